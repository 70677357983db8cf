"""Licence detection by canonical digest, using only built-in DataFrame functions.

Copies of a licence differ in case, punctuation, wrapping, list numbers, spelling and the names in
their copyright lines, none of which changes the terms (SPDX licence matching guidelines). These
differences are normalized away, and texts are matched to known licences by a hash join on the
digest. A text whose terms differ by even one word therefore never matches the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    when,
)

from cardwatch.llm.batches import sanitize_text
from cardwatch.llm.license_texts import (
    LONG_TEXT_DIGESTS,
    RIGHTS_RESERVED,
    iter_license_texts,
)
from cardwatch.session import create_small_df
from cardwatch.sources.scratch import materialize

# Maps variant spellings, matched as substrings, to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Broadcast catalogues of up to this many digests (10 MB); above that, Spark picks the join strategy.
MAX_BROADCAST_DIGESTS = 100_000

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_PATTERN = r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[])|©|c\) *+[0-9]{4})"
_LIST_NUMBER_PATTERN = r"(?:[0-9]{1,2}|[a-z])[.)] "
_IGNORED_PATTERN = rf"(?dm)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}.*?(?=all rights reserved|$)|{_LIST_NUMBER_PATTERN})"
_CANONICAL_RIGHTS_RESERVED = "allrightsreserved"


def canonicalize_lines(text: Column) -> Column:
    """Normalize text for matching, keeping only line breaks and significant letters and digits."""
    stripped = regexp_replace(lower(text), _IGNORED_PATTERN, "")
    expanded = replace(stripped, lit(" & "), lit("and"))
    alphanumeric = regexp_replace(replace(expanded, lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        alphanumeric,
    )


def _digest(lines: Column) -> Column:
    """Hash canonical lines, ignoring "all rights reserved" boilerplate unless it is the only text."""
    joined = replace(lines, lit("\n"))
    terms = when(joined == _CANONICAL_RIGHTS_RESERVED, joined).otherwise(
        replace(joined, lit(_CANONICAL_RIGHTS_RESERVED))
    )
    return sha2(terms, 256)


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Return distinct ``license`` and ``digest`` pairs from rows of ``license`` and ``text``."""
    canonical = texts.select(
        "license", canonicalize_lines(sanitize_text()).alias("lines")
    )
    non_empty = canonical.where(col("lines").rlike(r"[^\n]"))
    return non_empty.select("license", _digest(col("lines")).alias("digest")).distinct()


def build_standard_catalogue(
    spark: SparkSession, license_dir: str | None = None
) -> DataFrame:
    """Build a catalogue of the built-in licences and notices, plus any in ``license_dir``.

    Files are named ``<license>.txt``, as in the ``text`` directory of the SPDX licence list.
    """
    texts = create_small_df(spark, iter_license_texts(), "license string, text string")
    if license_dir is not None:
        license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
        texts = texts.union(
            spark.read.text(license_dir, wholetext=True).select(license_id, "value")
        )
    long_text_digests = create_small_df(
        spark, LONG_TEXT_DIGESTS, "license string, digest string"
    )
    return build_catalogue(texts).union(long_text_digests).distinct()


def scan_licenses(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each full text, paragraph and line against a catalogue from :func:`build_catalogue`.

    Returns one row per ``doc_id`` with the sorted matching ``licenses`` and ``is_license_text``,
    which is true if the full text matches; sample notices within it are then omitted. A bare
    "All rights reserved" notice is reported only if no licence matches. A null or empty text has no
    licence. Rows with the same id, including a null id, are treated as one document.
    """
    catalogue = materialize(catalogue)
    if catalogue.count() <= MAX_BROADCAST_DIGESTS:
        catalogue = broadcast(catalogue)
    # Wrapping in explode() stops the optimizer from recomputing the canonical form for each use.
    canonical = explode(array(btrim(canonicalize_lines(sanitize_text()), lit("\n"))))
    parts = array_distinct(
        concat(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    )
    digests = (
        documents.select("doc_id", canonical.alias("lines"))
        .select("doc_id", posexplode(parts).alias("position", "part"))
        .select(
            "doc_id",
            expr("position = 0 AS entire"),
            _digest(col("part")).alias("digest"),
        )
    )
    joined = digests.join(catalogue, "digest", "left").where(
        "entire OR license IS NOT NULL"
    )
    summary = joined.groupBy("doc_id").agg(
        collect_set("license").alias("named"),
        collect_set(when(col("entire"), col("license"))).alias("as_whole"),
    )
    is_license_text = size("as_whole") > 0
    license_ids = (
        when(is_license_text, col("as_whole"))
        .when(size("named") > 1, array_remove("named", RIGHTS_RESERVED))
        .otherwise(col("named"))
    )
    return summary.select(
        "doc_id",
        sort_array(license_ids).alias("licenses"),
        is_license_text.alias("is_license_text"),
    )
