"""Secrets in texts: known patterns, and strings whose characters are too evenly mixed to be words.

Everything is a Column expression. Places of regular-expression matches come from the lengths of the
matches and of the text between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.sources.tables import read_table

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: A quick look at a text that has no secret of the first three kinds.
ANY_KNOWN = r"(?i)password|passwd|secret|token|api_?key|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

#: Random strings change often between letters, cases and digits; names are made of longer pieces.
PIECE = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
#: Part of a candidate in one case without separators, which names with digits seldom have.
UNBROKEN = r"[a-z0-9]{20,}|[A-Z0-9]{20,}|[0-9A-Fa-f]{20,}"
#: Least Shannon entropy, in bits a character, and number of pieces that some window of a secret has.
#: Over 93 % of random strings of 20 characters with a digit reach them, and more of longer ones:
#: hexadecimal digits, other unbroken parts, and candidates with both cases or separators.
WINDOW = 20
LIMITS = {"hex": (2.8, 3), "unbroken": (3.2, 3), "other": (3.5, 8)}
#: Strings that look random but are no secrets: UUIDs, runs of the alphabet or of digits, examples, paths of words.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|abcdefgh|12345678|example|^([a-z]+[/_-]?)+$|^[0-9/_-]+$"

#: Longer texts are taken in parts, each up to the next place that no secret can lie across: before a
#: character that secrets don't have, or a space between letters or digits.
PART = r"""(?s).{4000}.*?(?=[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|\z)|.+"""
#: A long candidate's pieces; each has the windows that start in its first 200 characters.
STRETCH = rf"(?=(.{{1,{200 + WINDOW - 1}}})).{{1,200}}"

SPANS = "array<struct<start: int, kind: int, end: int>>"
KINDS = ("assign", "access", "hex", "entropy")


def _matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of all matches in code points, end exclusive; keep: of the match's second group."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if keep else found
    steps = F.arrays_zip(between.alias("a"), found.alias("b"), value.alias("c"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["a"])
        end = start + F.coalesce(F.length(x["b"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        good = x["b"].isNotNull() & (keep(x["c"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, none, step)["spans"]


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any window of the text, or of all of it if it is shorter.

    Sliding by one character changes two counts, so only their two terms of the sum are replaced.
    """

    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def count(part: Column, c: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, c, F.lit("")))

    def step(done: Column, i: Column) -> Column:
        new, gone = F.substr(text, i, F.lit(1)), F.substr(done["window"], F.lit(1), F.when(i > window, F.lit(1)).otherwise(F.lit(0)))
        kept = F.substr(done["window"], F.length(gone) + 1)
        n_gone, n_new = F.when(i > window, count(kept, gone)).otherwise(F.lit(0)), count(kept, new)
        total = done["total"] + F.when(i > window, term(n_gone) - term(n_gone + 1)).otherwise(F.lit(0.0)) + term(n_new + 1) - term(n_new)
        n = F.least(i, F.lit(window)).cast("double")
        full = (i >= window) | (i == F.length(text))
        best = F.when(full, F.greatest(done["best"], F.log2(n) - total / n)).otherwise(done["best"])
        return F.struct(total.alias("total"), best.alias("best"), F.concat(kept, new).alias("window"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit("").alias("window"))
    return F.when(F.length(text) > 0, F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step)["best"]).otherwise(F.lit(0.0))


def _stretches(value: Column) -> Column:
    """Short pieces of the value that together have all of its windows."""
    pieces = F.regexp_extract_all(value, F.lit(STRETCH), F.lit(1))
    return F.when(F.length(value) <= 200, F.array(value)).otherwise(F.filter(pieces, lambda x: F.length(x) >= WINDOW))


def _mixed(value: Column, alphabet: str) -> Column:
    """Whether the value reaches the limits of its alphabet."""
    bits, pieces = LIMITS[alphabet]

    def changes(x: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(x) - WINDOW + 1, F.lit(1)))
        return F.exists(starts, lambda i: F.regexp_count(F.substr(x, i, F.lit(WINDOW)), F.lit(PIECE)) >= pieces)

    return F.exists(_stretches(value), changes) & F.exists(_stretches(value), lambda x: highest_entropy(x) >= bits)


def _random_looking(text: Column, known: Column) -> Column:
    """Candidates that are mixed enough for their alphabet and neither allowed nor in a known span."""

    def secret(span: Column) -> Column:
        value = F.substr(text, span["start"] + 1, span["end"] - span["start"])
        parts = F.regexp_extract_all(value, F.lit(UNBROKEN), F.lit(0))
        unbroken = F.exists(parts, lambda x: F.when(x.rlike("^[0-9A-Fa-f]+$"), _mixed(x, "hex")).otherwise(_mixed(x, "unbroken")))
        apart = ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return apart & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED) & (unbroken | _mixed(value, "other"))

    return F.filter(_matches(text, CANDIDATE, 3), secret)


def _parts(text: Column) -> Column:
    """The text in parts that no secret lies across, so that time grows with its length and not faster."""
    return F.when(F.length(text) <= 4000, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(PART), F.lit(0)))


def _secrets_of(text: Column) -> Column:
    """Spans of all secrets of a part by start, then kind."""
    nothing = F.array().cast(SPANS)
    known = F.concat(_matches(text, ASSIGNMENT, 0, lambda value: F.length(value) >= 6), _matches(text, ACCESS_KEY, 1), _matches(text, HEX_RUN, 2))
    known = F.array(F.when(text.rlike(ANY_KNOWN), known).otherwise(nothing))
    every = F.transform(known, lambda k: F.array_sort(F.concat(k, F.when(text.rlike(CANDIDATE), _random_looking(text, k)).otherwise(nothing))))
    return F.element_at(every, 1)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: spans (start, kind, end) in code points by start, then kind; ``KINDS`` names the kinds.

    0: a value of 6 or more characters assigned to a name such as password or api_key; 1: an access key
    id of 20 or more characters; 2: 24 or more hexadecimal digits; 3: other strings of 20 or more
    characters with letters and digits that look random for their alphabet. Spans of one kind don't
    overlap. A null or empty text has none; all rows and columns stay as they are, but a column of this
    name is replaced.
    """
    found = F.transform(_parts(F.coalesce("text", F.lit(""))), lambda x: F.struct(F.length(x).alias("length"), _secrets_of(x).alias("spans")))

    def step(done: Column, part: Column) -> Column:
        def moved(x: Column) -> Column:
            return F.struct((x["start"] + done["at"]).alias("start"), x["kind"].alias("kind"), (x["end"] + done["at"]).alias("end"))

        own = F.transform(part["spans"], moved)
        lists = F.when(F.size(own) > 0, F.concat(done["lists"], F.array(own))).otherwise(done["lists"])
        return F.struct((done["at"] + part["length"]).alias("at"), lists.alias("lists"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("lists"))
    return docs.withColumn("secrets", F.flatten(F.aggregate(found, start, step)["lists"]))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text``, overlapping ones by one mask; all else stays as it is."""

    def masked(text: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            before = F.substr(text, done["at"] + 1, span["start"] - done["at"])
            out = F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(mask))).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(_secrets_of(text), start, step, lambda x: F.concat(x["out"], F.substr(text, x["at"] + 1)))

    return docs.withColumn("text", F.array_join(F.transform(_parts(F.col("text")), masked), ""))


def _listed(spans: Column) -> Column:
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each of ``documents``."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    known = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
