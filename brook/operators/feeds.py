"""Book-search feeds: stored JSON responses flattened into Book rows, compared and encoded.

Two feeds answer the same searches in different shapes:

- ``documents`` responses: ``{"documents": [{title, authors[], publisher, isbn, price, datetime, ...}]}``
  become Books with ``source = 'feed_a'``;
- ``items`` responses: ``{"items": [{title, author, publisher, isbn, discount, pubdate, ...}]}``
  become Books with ``source = 'feed_b'`` and the discount text read as the price.

Bodies are parsed once, as variants (JVM-side); a field of an unexpected type is null and its book
stays. A body that is not valid JSON is set aside instead of failing the job: ``feed_outcomes`` yields book rows and rejected bodies
from one parse, ``rejected_responses`` the rejected bodies alone. A repeated body is processed
again, since de-duplication is the consumer's decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.functions.book_message import encode_book
from brook.functions.text import digits_to_int, last_token, strip_ws

BOOK_COLUMNS = ["title", "author", "publisher", "isbn", "price", "publication_date", "source"]
BOOK_ROW_COLUMNS = ["response_id", "item_index", *BOOK_COLUMNS]

FEEDS = {
    "documents": ("documents", "feed_a"),
    "items": ("items", "feed_b"),
}


def _parsed(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of ``feed`` with ``_doc``, the body as a variant, null when it is not one valid JSON value.

    The body is parsed as the only element of a list, so text after a complete value is not overlooked.
    The row goes through ``inline`` so that later filters and columns read the parsed value, not the body.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    parsed = responses.where(F.col("feed") == feed).select(
        F.inline(F.array(F.struct("response_id", "body", listed.alias("_list"))))
    )
    second = F.try_variant_get("_list", "$[1]", "variant")
    return parsed.select(
        "response_id", "body", F.when(second.isNull(), F.try_variant_get("_list", "$[0]", "variant")).alias("_doc")
    )


def _elements(feed: str) -> F.Column:
    return F.try_variant_get("_doc", f"$.{FEEDS[feed][0]}", "array<variant>")


def rejected_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of ``feed`` whose body is not valid JSON: ``response_id, body``."""
    return _parsed(responses, feed).where("_doc is null").select("response_id", "body")


def _items(responses: DataFrame, feed: str) -> DataFrame:
    return _parsed(responses, feed).select("response_id", F.posexplode(_elements(feed)).alias("item_index", "item"))


def _whole_number(value: F.Column) -> F.Column:
    """An integer given as a number or as text; null when it has a fraction or doesn't fit."""
    return F.when(value == F.floor(value), value.try_cast("int"))


def _book_fields(feed: str) -> list[tuple[str, F.Column]]:
    """Book columns (name, expression) of one flattened element (``item``, ``item_index``) of ``feed``."""

    def get(name: str, kind: str = "string") -> F.Column:
        return F.try_variant_get("item", f"$.{name}", kind)

    if feed == "documents":
        author = F.array_join(get("authors", "array<string>"), ",")
        price = _whole_number(get("price", "double"))
        published = get("datetime")
    else:
        author = get("author")
        price = digits_to_int(get("discount"))
        published = get("pubdate")
    return [
        ("item_index", F.col("item_index").cast("int")),
        ("title", get("title")),
        ("author", author),
        ("publisher", get("publisher")),
        ("isbn", get("isbn")),
        ("price", price),
        ("publication_date", published),
        ("source", F.lit(FEEDS[feed][1])),
    ]


def _description(feed: str) -> F.Column:
    return F.try_variant_get("item", "$.contents" if feed == "documents" else "$.description", "string").alias("description")


def _book_columns(feed: str) -> list[F.Column]:
    return [expr.alias(name) for name, expr in _book_fields(feed)]


def normalize_documents_feed(responses: DataFrame) -> DataFrame:
    """One Book row per element of each valid ``documents`` response.

    ``author`` is the authors joined with ',' (an empty list gives ''), ``price`` and ``isbn`` are
    as given, ``publication_date`` is the datetime text as given, ``source`` is ``feed_a``.
    """
    return _items(responses, "documents").select("response_id", *_book_columns("documents"))


def normalize_items_feed(responses: DataFrame) -> DataFrame:
    """One Book row per element of each valid ``items`` response.

    ``title`` keeps its markup, ``price`` is the discount when it is all ASCII digits (else null),
    ``publication_date`` is ``pubdate`` as given, ``source`` is ``feed_b``.
    """
    return _items(responses, "items").select("response_id", *_book_columns("items"))


def feed_outcomes(responses: DataFrame, feed: str) -> DataFrame:
    """Each response of ``feed`` parsed once: one ``outcome = 'book'`` row per listed book (the
    Book columns) and one ``outcome = 'rejected'`` row per body that is not valid JSON (with the
    ``body``). Written once, it yields both the books and the set-aside bodies."""
    ok = F.col("_doc").isNotNull()
    flattened = _parsed(responses, feed).select(
        "response_id",
        ok.alias("_ok"),
        F.when(~ok, F.col("body")).alias("body"),
        F.posexplode_outer(_elements(feed)).alias("item_index", "item"),
    ).where(~F.col("_ok") | F.col("item_index").isNotNull())
    book = F.col("_ok")
    return flattened.select(
        "response_id",
        *[F.when(book, expr).alias(name) for name, expr in _book_fields(feed)],
        F.when(book, _description(feed)).alias("description"),
        "body",
        F.when(book, F.lit("book")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def normalized_books(responses: DataFrame) -> DataFrame:
    """Book rows of both feeds together."""
    return normalize_documents_feed(responses).unionByName(normalize_items_feed(responses))


def isbn_price_comparison(books: DataFrame) -> DataFrame:
    """Lowest listed price per ISBN-13 in each feed, and the gap (items minus documents).

    ``isbn13`` is the last space-separated token of the trimmed ISBN text; rows with an empty
    ISBN-13 or a missing or non-positive price are ignored.
    """
    isbn13 = last_token(strip_ws("isbn"), " ")
    usable = books.select(isbn13.alias("isbn13"), "price", "source").where(
        (F.col("isbn13") != "") & (F.col("price") > 0)
    )
    per_isbn = usable.groupBy("isbn13").agg(
        F.min(F.when(F.col("source") == FEEDS["documents"][1], F.col("price"))).alias("documents_min_price"),
        F.min(F.when(F.col("source") == FEEDS["items"][1], F.col("price"))).alias("items_min_price"),
    )
    return per_isbn.withColumn("price_gap", F.col("items_min_price") - F.col("documents_min_price"))


def encode_messages(books: DataFrame, keys: tuple[str, ...] = ("response_id", "item_index", "source")) -> DataFrame:
    """Each Book row with its Book message encoding in ``payload`` (see ``brook.functions.book_message``)."""
    return books.select(*keys, encode_book().alias("payload"))


def master_catalogue(books: DataFrame) -> DataFrame:
    """One entry per ISBN-13 from the listings of both feeds (Book rows with ``fetched_at``).

    Title, author and publisher are those of the newest listing, prices those of each feed's newest
    listing with a price above 0. Title markup is removed and authors are separated by commas. The newest
    is the last by ``fetched_at``, ``response_id`` and ``item_index``, so reading order doesn't matter.
    """
    order = ["fetched_at", "response_id", "item_index"]
    newest = F.max(F.struct(*order, "title", "author", "publisher")).alias("newest")

    def price(feed: str) -> F.Column:
        own = (F.col("source") == FEEDS[feed][1]) & (F.col("price") > 0)
        return F.max(F.when(own, F.struct(*order, "price")))["price"].alias(f"{feed}_price")

    return (
        books.withColumn("isbn13", last_token(strip_ws("isbn"), " "))
        .where(F.col("isbn13") != "")
        .groupBy("isbn13")
        .agg(newest, price("documents"), price("items"), F.count(F.lit(1)).alias("listings"), F.max("fetched_at").alias("last_seen"))
        .select(
            "isbn13",
            F.regexp_replace("newest.title", "</?b>", "").alias("title"),
            F.translate("newest.author", "^", ",").alias("author"),
            F.col("newest.publisher").alias("publisher"),
            "documents_price",
            "items_price",
            "listings",
            "last_seen",
        )
    )


#: Letters, combining marks and decimal digits in a row.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def search_index(books: DataFrame) -> DataFrame:
    """``word, isbn13, title_hits, description_hits, books_with_word`` over the newest listing of each ISBN-13.

    ``books`` are listings with their description and ``fetched_at``. Words are compared in lower case and
    bold tags are no text. Books are counted per word before they meet the entries of that word, so a word
    that most books have isn't gathered anywhere.
    """
    newest = F.max(F.struct("fetched_at", "response_id", "item_index", "title", "description")).alias("newest")
    listed = books.withColumn("isbn13", last_token(strip_ws("isbn"), " ")).where(F.col("isbn13") != "").groupBy("isbn13").agg(newest)

    def words(name: str, is_title: bool) -> F.Column:
        text = F.regexp_replace(F.coalesce(F.col(f"newest.{name}"), F.lit("")), "</?b>", "")
        return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.struct(F.lower(w).alias("word"), F.lit(is_title).alias("in_title")))

    hits = listed.select("isbn13", F.inline(F.concat(words("title", True), words("description", False))))
    entries = hits.groupBy("word", "isbn13").agg(F.count_if("in_title").alias("title_hits"), F.count_if(~F.col("in_title")).alias("description_hits"))
    shared = entries.groupBy("word").agg(F.count(F.lit(1)).alias("books_with_word"))
    return entries.join(shared, "word")
