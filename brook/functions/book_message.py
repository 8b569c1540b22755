"""The Book message: a flat proto3 record carried as the value of ``book`` topic records.

Wire layout (proto3): 1 title, 2 author, 3 publisher, 4 isbn (strings), 5 price (int32 varint),
6 publication_date, 7 source (strings). Fields are written in number order; empty strings, nulls
and a zero price are omitted, so a decoder reads absent fields as '' and 0.

Both directions are Spark expressions and need no Python worker. Encoding assembles hex text field
by field, then takes ``unhex``. Decoding folds over the fields: each step reads the tag at the place
reached, then the value, and moves on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field numbers of the Book message, in wire order, with their kinds.
BOOK_FIELDS = [
    (1, "title", "string"),
    (2, "author", "string"),
    (3, "publisher", "string"),
    (4, "isbn", "string"),
    (5, "price", "int32"),
    (6, "publication_date", "string"),
    (7, "source", "string"),
]

BOOK_STRUCT = T.StructType(
    [
        T.StructField(name, T.IntegerType() if kind == "int32" else T.StringType())
        for _, name, kind in BOOK_FIELDS
    ]
)


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def _varint_hex(n: Column, max_bytes: int) -> Column:
    """Hex text of the base-128 varint of ``n`` (a long read as unsigned 64-bit)."""
    pieces = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(n, 7 * i)
        # Shift distances of 64 or more wrap around on the JVM, so the last byte never continues.
        more = F.shiftrightunsigned(n, 7 * (i + 1)) != 0 if 7 * (i + 1) < 64 else F.lit(False)
        byte = (rest.bitwiseAND(F.lit(0x7F))).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        present = F.lit(True) if i == 0 else (rest != 0)
        pieces.append(F.when(present, _hex_byte(byte)))
    return F.concat_ws("", *pieces)


def _string_field_hex(number: int, c: Column) -> Column:
    tag = f"{(number << 3) | 2:02X}"
    length = F.octet_length(c).cast("long")
    body = F.concat(F.lit(tag), _varint_hex(length, 5), F.hex(F.encode(c, "UTF-8")))
    return F.when(c.isNotNull() & (F.length(c) > 0), body)


def _int32_field_hex(number: int, c: Column) -> Column:
    tag = f"{(number << 3) | 0:02X}"
    # Negative int32 values are sign-extended to 64 bits: the standard ten-byte varint.
    body = F.concat(F.lit(tag), _varint_hex(c.cast("long"), 10))
    return F.when(c.isNotNull() & (c != 0), body)


def encode_book(columns: dict[str, Column] | None = None) -> Column:
    """A binary Book payload built from columns named like the message fields."""
    columns = columns or {}
    parts = []
    for number, name, kind in BOOK_FIELDS:
        c = columns.get(name, F.col(name))
        if kind == "int32":
            parts.append(_int32_field_hex(number, c.cast("int")))
        else:
            parts.append(_string_field_hex(number, c.cast("string")))
    return F.unhex(F.concat_ws("", *parts))


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` is ``value``, computed once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _varint(payload: str, at: str) -> str:
    """``value`` of the varint that starts at byte ``at``, and ``next``, the place after it (-1: malformed)."""

    def byte(place: str) -> str:
        return f"cast(conv(hex(substring({payload}, {place} + 1, 1)), 16, 10) as bigint)"

    broken = f"(v.next >= octet_length({payload}) or i = 9 and c > 1)"
    taken = f"""named_struct('value', v.value | shiftleft(c & 127, i * 7), 'next', if({broken}, -1, v.next + 1),
        'more', not {broken} and c >= 128)"""
    long_form = f"""aggregate(sequence(0, 9), named_struct('value', 0L, 'next', {at}, 'more', true),
        (v, i) -> if(v.more, {_let("c", byte("v.next"), taken)}, v), v -> named_struct('value', v.value, 'next', v.next))"""
    return _let("b", byte(at), f"if({at} < octet_length({payload}) and b < 128, named_struct('value', b, 'next', {at} + 1), {long_form})")


def _with_next_field(payload: str) -> str:
    """The message ``s`` read so far with the field that starts at ``s.at``; that is -1 after a malformed one."""
    size, number, wire = f"octet_length({payload})", "shiftrightunsigned(tag.value, 3)", "(tag.value & 7)"
    texts = ", ".join(str(k) for k, _, kind in BOOK_FIELDS if kind == "string")
    fits = f"(x.value between 0 and {size} - x.next)"
    end = f"case when {wire} = 0 then x.next when {fits} then cast(x.next + x.value as int) else -1 end"
    broken = f"""tag.next < 0 or x.next < 0 or {number} = 0
        or {wire} = 2 and {number} in ({texts}) and not coalesce(is_valid_utf8(text), false)"""
    fields = []
    for k, name, kind in BOOK_FIELDS:
        # The low 32 bits of a varint are the int32; shifts of 64 bits keep its sign.
        new, of_kind = ("cast(shiftright(shiftleft(x.value, 32), 32) as int)", 0) if kind == "int32" else ("text", 2)
        fields.append(f"'{name}', if({number} = {k} and {wire} = {of_kind}, {new}, s.{name})")
    merged = f"named_struct('at', if({broken}, -1, {end}), {', '.join(fields)})"
    text = f"if({wire} = 2 and {fits} and {number} in ({texts}), cast(substring({payload}, x.next + 1, cast(x.value as int)) as string), null)"
    fixed = f"named_struct('value', case {wire} when 1 then 8L when 5 then 4L else -1L end, 'next', tag.next)"
    content = f"if(tag.next >= 0 and {wire} in (0, 2), {_varint(payload, 'tag.next')}, {fixed})"
    read = _let("tag", _varint(payload, "s.at"), _let("x", content, _let("text", text, merged)))
    return f"if(s.at >= 0 and s.at < {size}, {read}, s)"


def decode_book(payload: str) -> Column:
    """Struct of the seven Book fields in column ``payload``, plus ``valid``.

    Fields may come in any order; of a repeated one the last counts, and unknown ones are skipped. For a
    null or malformed payload the fields are null.
    """
    payload = f"`{payload}`"
    step = f"(s, k) -> {_with_next_field(payload)}"
    empty = ", ".join(f"'{name}', {0 if kind == 'int32' else repr('')}" for _, name, kind in BOOK_FIELDS)
    usual = f"aggregate(sequence(1, {len(BOOK_FIELDS)}), named_struct('at', 0, {empty}), {step})"
    # Only messages with further fields go on; each takes two bytes or more.
    left = f"octet_length({payload}) - m.at"
    whole = _let("m", usual, f"if(m.at < 0 or {left} <= 0, m, aggregate(sequence(0, cast(({left}) / 2 as int)), m, {step}))")
    fields = ", ".join(f"'{name}', if(m.at >= 0, m.{name}, null)" for _, name, _ in BOOK_FIELDS)
    valid = f"{payload} is not null and coalesce(m.at >= 0, false)"
    return F.expr(_let("m", whole, f"named_struct({fields}, 'valid', {valid})"))


def with_book(records: DataFrame, payload: str = "value") -> DataFrame:
    """``records`` with the seven fields of the Book in ``payload`` and ``valid``, as by ``decode_book``.

    A message written in number order, as encoders do, is read field by field in compiled code: each
    field's tag and the first three bytes behind it are one number. Anything else, such as values of over
    two million or malformed messages, goes to ``decode_book``.
    """
    steps, at, value = ["0 as _book_at_0"], "_book_at_0", f"`{payload}`"
    for field, name, kind in BOOK_FIELDS:
        word, size, width = f"_book_word_{field}", f"_book_size_{field}", f"_book_width_{field}"
        low = [f"(({word} >> {16 - 8 * byte} & 127) << {7 * byte})" for byte in range(3)]
        here = f"{word} >> 24 = {field << 3 | (0 if kind == 'int32' else 2)}"
        steps += [
            f"cast(conv(rpad(hex(substring({value}, {at} + 1, 4)), 8, '0'), 16, 10) as bigint) as {word}",
            # Tag and varint together; null if that goes on behind the third byte.
            f"case when not {here} then 0 when {word} & {0x80 << 16} = 0 then 2 when {word} & {0x80 << 8} = 0 then 3 when {word} & 128 = 0 then 4 end as {width}",
            f"cast(case {width} when 0 then 0 when 2 then {low[0]} when 3 then {low[0]} + {low[1]} when 4 then {' + '.join(low)} end as int) as {size}",
        ]
        if kind == "int32":
            steps += [f"{size} as _book_{name}", f"{at} + {width} as _book_at_{field}"]
        else:
            steps += [f"cast(substring({value}, {at} + {width} + 1, {size}) as string) as _book_{name}", f"{at} + {width} + {size} as _book_at_{field}"]
        at = f"_book_at_{field}"
    valid = " and ".join(f"is_valid_utf8(_book_{name})" for _, name, kind in BOOK_FIELDS if kind == "string")
    fields = ", ".join(f"'{name}', _book_{name}" for _, name, _ in BOOK_FIELDS)
    steps.append(f"if({at} = octet_length({value}) and {valid}, named_struct({fields}, 'valid', true), null) as _book")
    df = records.selectExpr("*", *steps)  # each step refers to those before it
    df = df.select(*records.columns, F.coalesce("_book", decode_book(payload)).alias("_book"))
    # Through ``inline``, so that a later filter on a field doesn't read each message once more.
    return df.select(*records.columns, F.inline(F.array("_book")))
