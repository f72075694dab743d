"""Scoring pairs of lines that describe the same venue across registries and days.

Lines of every kept daily download are cleaned and collapsed to distinct venue
versions (a venue listed unchanged for many days is one version).  Candidate
pairs share a specific key -- the cleaned telephone, the normalised e-mail or, within
a locality, the sound of the name's last word or the last word of the address (mostly
the street number) -- and all versions that share one are compared.  Without a common
telephone or e-mail, a pair can only reach the threshold if name and address both
nearly agree, so an error in one leaves the key of the other.  A pair that can't reach the threshold, as lengths and
letters of its texts show, is dropped at once.  Every other one is scored on name, address, telephone, e-mail and
locality agreement; pairs reaching the threshold are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.plans.directory import directory_rows
from padron.session import run_folder
from padron.sources.lines import union_all

VERSION_COLUMNS = ("dataset", "cod_localidad", "nombre", "domicilio", "numero_de_telefono", "mail")
WEIGHTS = {"name": 0.35, "address": 0.2, "phone": 0.2, "mail": 0.15, "locality": 0.1}
PART = 2000


def _norm_text(c: Column) -> Column:
    """Lower case, accents dropped (also those stored as marks of their own), punctuation to spaces, spaces collapsed."""
    base = F.translate(F.regexp_replace(F.lower(c), r"\p{M}", ""), "áéíóúüñàèìòù", "aeiouunaeiou")
    return F.trim(F.regexp_replace(F.regexp_replace(base, r"[^a-z0-9]+", " "), r"\s+", " "))


def _similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, 0 when either side is missing."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.coalesce(F.when(longest > 0, 1 - F.levenshtein(a, b) / longest), F.lit(0.0))


def venue_versions(rows: DataFrame) -> DataFrame:
    """Distinct cleaned venue versions with a representative line and the days they were listed."""
    return (rows.groupBy(*VERSION_COLUMNS).agg(
        F.min("line_id").alias("line_id"), F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"))
        .withColumn("vid", F.struct("dataset", "line_id"))
        .withColumn("name_key", _norm_text(F.col("nombre")))
        .withColumn("address_key", _norm_text(F.col("domicilio")))
        .withColumn("mail_key", F.lower(F.trim("mail"))))


def _letter_pairs(text: Column) -> Column:
    """The pairs of neighbouring characters in ``text`` as 64 bits; one edit takes away and adds at most two."""
    def add(bits: Column, at: Column) -> Column:
        place = F.pmod(F.xxhash64(F.substring(text, at, F.lit(2))), F.lit(64)).cast("int")
        return bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    none = F.lit(0).cast("long")
    return F.when(F.length(text) > 1, F.aggregate(F.sequence(F.lit(1), F.length(text) - 1), none, add)).otherwise(none)


def _most_similar(text: str) -> Column:
    """What ``_similarity`` of two texts can't exceed, from their lengths and letter pairs alone."""
    one, other = F.col(f"a.{text}_pairs"), F.col(f"b.{text}_pairs")
    length, other_length = F.col(f"a.{text}_length"), F.col(f"b.{text}_length")
    longest = F.greatest(length, other_length)
    edits = F.greatest(F.abs(length - other_length), F.bit_count(one.bitwiseAND(F.bitwise_not(other))) / 2,
                       F.bit_count(other.bitwiseAND(F.bitwise_not(one))) / 2)
    return F.coalesce(F.when(longest > 0, 1 - edits / longest), F.lit(0.0))


def _agree(c: str) -> Column:
    return F.coalesce((F.col(f"a.{c}") == F.col(f"b.{c}")).cast("double"), F.lit(0.0))


def candidate_pairs(versions: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(vid, rep) pairs of versions that share a key and may reach ``threshold``, the smaller version as rep.

    Versions with a common key meet in parts of about ``PART``, so a key that many share is spread over tasks.  Only
    pairs whose lengths, letter pairs and contacts leave the threshold within reach are kept.
    """
    def in_locality(kind: str, word: Column) -> Column:
        return F.when(word != "", F.concat(F.lit(f"{kind}:"), F.col("cod_localidad").cast("string"), F.lit(":"), word))
    blocks = F.array_compact(F.array(
        F.concat(F.lit("t:"), F.col("numero_de_telefono")),
        F.when(F.col("mail_key").contains("@"), F.concat(F.lit("m:"), F.col("mail_key"))),
        in_locality("n", F.soundex(F.substring_index("name_key", " ", -1))),
        in_locality("a", F.substring_index("address_key", " ", -1))))
    keyed = versions.select(
        "vid", "cod_localidad", F.when(F.col("numero_de_telefono").isNotNull(), F.xxhash64("numero_de_telefono")).alias("phone"),
        F.when(F.col("mail_key").contains("@"), F.xxhash64("mail_key")).alias("mail"),
        *[c for text in ("name", "address") for c in (F.length(f"{text}_key").alias(f"{text}_length"),
                                                      _letter_pairs(F.col(f"{text}_key")).alias(f"{text}_pairs"))],
        F.explode(blocks).alias("block"))
    shared = (keyed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
              .select("block", F.ceil(F.col("n") / PART).alias("parts")))
    keyed = keyed.join(shared, "block")
    one = keyed.withColumn("part", F.pmod(F.xxhash64("vid"), F.col("parts"))).alias("a")
    other = keyed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("b")
    most = (_most_similar("name") * WEIGHTS["name"] + _most_similar("address") * WEIGHTS["address"]
            + _agree("phone") * WEIGHTS["phone"] + _agree("mail") * WEIGHTS["mail"]
            + _agree("cod_localidad") * WEIGHTS["locality"])
    return (one.join(other.hint("merge"), (F.col("a.block") == F.col("b.block")) & (F.col("a.part") == F.col("b.part"))
                     & (F.col("a.vid") > F.col("b.vid")) & (most > threshold - 0.0001))  # scores are rounded
            .select("a.vid", F.col("b.vid").alias("rep")).distinct())


def score_pairs(pairs: DataFrame, versions: DataFrame, threshold: float = 0.6) -> DataFrame:
    a = versions.select([F.col(c).alias(f"a_{c}") for c in versions.columns])
    b = versions.select([F.col(c).alias(f"b_{c}") for c in versions.columns])
    joined = pairs.join(a, F.col("vid") == F.col("a_vid")).join(b, F.col("rep") == F.col("b_vid"))
    parts = {
        "name": _similarity(F.col("a_name_key"), F.col("b_name_key")),
        "address": _similarity(F.col("a_address_key"), F.col("b_address_key")),
        "phone": F.coalesce((F.col("a_numero_de_telefono") == F.col("b_numero_de_telefono")).cast("double"),
                            F.lit(0.0)),
        "mail": F.coalesce(((F.col("a_mail_key") == F.col("b_mail_key")) & F.col("a_mail_key").contains("@"))
                           .cast("double"), F.lit(0.0)),
        "locality": F.coalesce((F.col("a_cod_localidad") == F.col("b_cod_localidad")).cast("double"), F.lit(0.0)),
    }
    score = sum((parts[k] * w for k, w in WEIGHTS.items()), F.lit(0.0))
    return (joined.select(
        F.col("a_dataset").alias("dataset"), F.col("a_line_id").alias("line_id"),
        F.col("b_dataset").alias("match_dataset"), F.col("b_line_id").alias("match_line_id"),
        F.round(score, 4).alias("score"), F.round(parts["name"], 4).alias("name_similarity"),
        parts["phone"].cast("boolean").alias("same_phone"), parts["mail"].cast("boolean").alias("same_mail"))
        .where(F.col("score") >= threshold))


def venue_duplicate_matcher(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of venue versions, across registries and days, scored as the same venue."""
    folder = run_folder(spark, "venue_versions")
    venue_versions(directory_rows(spark, tables_dir, "daily")).write.parquet(folder)
    versions = spark.read.parquet(folder)  # used by blocking and scoring; computed once
    return score_pairs(candidate_pairs(versions, threshold), versions, threshold)
