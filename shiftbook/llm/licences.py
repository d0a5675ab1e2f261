"""Detect licences by hashing their normalised text, using only native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.licence_texts import LONG_TEXT_DIGESTS, known_texts
from shiftbook.llm.tables import materialize_for_join, select_texts
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.schemas import STRING, columns
from shiftbook.sources.filesystem import escape_glob
from shiftbook.sources.metadata import create_local_df

CATALOGUE_SCHEMA = columns(licence=STRING, text=STRING)
_DIGESTS_SCHEMA = columns(licence=STRING, digest=STRING)

# Maps equivalent spelling variants to a canonical form. Spaces and hyphens are stripped before this
# is applied, so "sub-license" and "per cent" need no entry.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches at the start of a line, after any comment markers: either a copyright notice, up to "all
# rights reserved" or the end of the line, or a clause number or letter.
_LINE_PREFIX_PATTERN = r"""(?mx) ^ [^\p{L}\p{N}©\n]*+ (?:
    (?: copyright \h*+ (?: \(c\) | © | \d{4} | [\[<] ) | © | c\) \h*+ \d{4} )
        .*? (?= all\h+rights\h+reserved | $ )
    | (?: \d{1,2} | [a-z] ) [.)] \h
)"""

# Ordered from coarsest to finest: a full-text match takes precedence over paragraph and line matches.
_UNITS = ("text", "paragraph", "line")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's `doc_id`, sorted `licences`, and the coarsest `unit` that matched.

    The full text is looked up in `catalogue` (`licence`, `text`), which defaults to the built-in
    one. Notices are usually embedded in other text, so each complete paragraph and line is also
    looked up, and those matches are used unless the full text matches. A licence that is only
    mentioned in a sentence, or has a word changed, is not detected.

    Unmatched rows, including null and blank texts, have empty `licences` and a null `unit`. Rows
    with duplicate or null ids are matched independently on their own text. A text listed under
    several licences gets all of them. Catalogue entries with a null name or no words are ignored.
    """
    digests_df = (
        builtin_digests(docs.sparkSession)
        if catalogue is None
        else _hash_catalogue(catalogue)
    )
    texts_df = select_texts(docs).withColumn(
        "key", F.struct("doc_id", F.xxhash64("text").alias("hash"))
    )
    units_df = texts_df.select(
        "key", F.posexplode(_split_into_units(F.col("text"))).alias("level", "units")
    )
    # Explode a one-element array so the digest isn't recomputed for the null check before the join.
    digest = F.explode(F.array(licence_digest(F.col("unit"))))
    licence = F.col("licence")
    matches_df = (
        units_df.select("key", "level", F.explode("units").alias("unit"))
        .select("key", "level", digest.alias("digest"))
        .join(materialize_for_join(digests_df, "licences"), "digest")
        .groupBy("key")
        .agg(
            F.min("level").alias("level"),
            F.collect_set(F.when(F.col("level") == 0, licence)).alias("entire"),
            F.collect_set(licence).alias("anywhere"),
        )
    )
    licences = F.when(F.col("level") == 0, F.col("entire")).otherwise(F.col("anywhere"))
    return (
        texts_df.select("key")
        .join(hint_sort_merge(matches_df), "key", "left")
        .select(
            "key.doc_id",
            F.coalesce(F.sort_array(licences), F.array()).alias("licences"),
            F.get(F.lit(list(_UNITS)), "level").alias("unit"),
        )
    )


def normalize_licence_text(text: Column) -> Column:
    """Normalise text to lowercase letters and digits with canonical spellings.

    Copyright notices and clause numbers are removed.
    """
    stripped = F.regexp_replace(F.lower(text), _LINE_PREFIX_PATTERN, "")
    normalized = F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}]+", ""
    )
    for variant, canonical in _SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalized, "allrightsreserved(?=.)", "")


def licence_digest(text: Column) -> Column:
    return F.sha2(normalize_licence_text(text), 256)


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return the `licence` and `digest` of every built-in licence text and notice."""
    short_digests_df = _hash_catalogue(
        create_local_df(spark, known_texts(), CATALOGUE_SCHEMA)
    )
    return short_digests_df.unionByName(
        create_local_df(spark, LONG_TEXT_DIGESTS, _DIGESTS_SCHEMA)
    )


def read_catalogue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, e.g. SPDX's `<identifier>.txt`."""
    files_df = spark.read.text(escape_glob(catalogue_dir), wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(licence.alias("licence"), F.col("value").alias("text"))


def _hash_catalogue(catalogue: DataFrame) -> DataFrame:
    return (
        catalogue.select("licence", licence_digest(F.col("text")).alias("digest"))
        .filter(
            F.col("licence").isNotNull()
            & (F.col("digest") != licence_digest(F.lit("")))
        )
        .distinct()
    )


def _split_into_units(text: Column) -> Column:
    """Return the full text, plus the multi-line paragraphs and distinct lines that differ from it."""

    def is_separate_unit(paragraph: Column) -> Column:
        return paragraph.contains("\n") & (paragraph != text)

    paragraphs = F.filter(F.split(text, r"\n\s*\n"), is_separate_unit)
    lines = F.array_remove(F.array_distinct(F.split(text, r"\n")), text)
    return F.array(F.array(text), paragraphs, lines)
