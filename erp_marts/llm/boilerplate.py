"""Removal of lines that a site repeats on many of its pages.

For each site the pages that contain a line are divided by all its pages; lines over the
allowed share are boilerplate there and go, while the same line on another site may stay.
Pages of identical text count as one, so that a page with many copies keeps its own prose.
Lines are compared without white space at their ends; lines without a word always stay.

Results for odd input: a NULL text stays NULL; a NULL site is a site of its own; repeated
rows are cleaned alike; other columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.llm.storage import stored

#: Share of a site's pages from which a line is boilerplate, and the pages it needs at
#: least, so that small sites keep what two pages happen to share.  The share is low, since
#: menus and notices often stand in one section of a site only.
MAX_SHARE = 0.01
MIN_PAGES = 5

#: Boilerplate lines up to which the list is sent to all executors (16 bytes each).
BROADCAST_LINES = 500_000

_KEYS = r"transform(split(text, '\n'), l -> xxhash64(trim(BOTH ' \t\r' FROM l)))"
_BLANK = "xxhash64('')"


def boilerplate_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and the hashes ``lines`` of its boilerplate lines."""
    pages = docs.select(F.col(site).alias("site"), "text", F.xxhash64("text").alias("page"))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("total"))
    counts = (pages.select("site", "page", F.explode(F.expr(f"array_distinct({_KEYS})")).alias("line"))
              .where(f"line <> {_BLANK}").groupBy("site", "line").agg(F.count_distinct("page").alias("pages"))
              .where(F.col("pages") >= min_pages))
    return (counts.join(totals, counts.site.eqNullSafe(totals.site))
            .where(F.col("pages") > max_share * F.col("total"))
            .select(counts.site, "line"))


def _without_lines(docs: DataFrame, site: str, max_share: float, min_pages: int) -> DataFrame:
    """The documents with ``_kept``: the text without boilerplate lines, and how many there were."""
    found = stored(boilerplate_lines(docs, site, max_share, min_pages), "boilerplate")
    marked = docs.withColumn("_site", F.col(site))
    if found.count() <= BROADCAST_LINES:
        # A site has at most (lines of an average page / max_share) such lines.
        lists = F.broadcast(found.groupBy(F.col("site").alias("_listed")).agg(
            F.collect_set("line").alias("_lines")))
        marked = marked.join(lists, marked._site.eqNullSafe(lists._listed), "left").drop("_listed")
    else:
        # Line by line: each different text of a site gets the boilerplate it contains.
        marked = marked.withColumn("_text", F.xxhash64("text"))
        texts = marked.select("_site", "_text", F.explode(F.expr(f"array_distinct({_KEYS})")).alias("line"))
        own = (texts.join(found, texts._site.eqNullSafe(found.site) & (texts.line == found.line))
               .groupBy(F.col("_site").alias("_listed"), F.col("_text").alias("_hash"))
               .agg(F.collect_set(texts.line).alias("_lines")))
        marked = (marked.join(own, marked._site.eqNullSafe(own._listed) & (marked._text == own._hash), "left")
                  .drop("_listed", "_hash", "_text"))
    kept = F.expr(r"""transform(array(filter(split(text, '\n'), l ->
        NOT array_contains(_lines, xxhash64(trim(BOTH ' \t\r' FROM l))))), k ->
        struct(array_join(k, '\n') AS text, size(split(text, '\n')) - size(k) AS dropped))[0]""")
    return marked.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))


def drop_site_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                    min_pages: int = MIN_PAGES) -> DataFrame:
    """The documents with boilerplate lines taken out of ``text``, and ``n_dropped_lines``.

    A column of the latter name is replaced.
    """
    return (_without_lines(docs, site, max_share, min_pages)
            .withColumns({"text": F.coalesce("_kept.text", "text"),
                          "n_dropped_lines": F.coalesce("_kept.dropped", F.lit(0)).cast("long")})
            .select(*[c for c in docs.columns if c != "n_dropped_lines"], "n_dropped_lines"))


def clean_texts(docs: DataFrame) -> DataFrame:
    """The documents in the same columns, without boilerplate lines; ``n_chars`` follows the text."""
    cleaned = _without_lines(docs, "source", MAX_SHARE, MIN_PAGES).withColumn("text", F.coalesce("_kept.text", "text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.select(*docs.columns)


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_site_lines(docs.select("doc_id", "source", "text"))
