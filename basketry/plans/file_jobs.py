"""Jobs over raw basket and profile files.

The main job reads the basket file ``D.dat`` and the profile file ``U.dat``,
mines frequent itemsets, derives rules, recommends one item per profile line
and writes two text folders: ``Freq`` (one itemset per line, items from least
to most frequent, lines in byte order, no counts) and ``Rec`` (one integer per
profile line, in line order, 0 when no rule applies). Any malformed line in
either file fails the job before anything is written.

Every job takes the folder of stored tables; output folders default to fresh
paths under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.baskets import ITEMS
from basketry.operators.mining import mine
from basketry.operators.recommend import recommend, undominated_rules
from basketry.operators.rules import association_rules, rank_rules
from basketry.operators.sampled_mining import mine_by_sample
from basketry.plans.context import keep, scratch_path
from basketry.sources import lines as L
from basketry.sources.tables import read_table
from basketry.sources.text import number_file_lines, read_text_folder, refuse_existing, write_text_folder

log = logging.getLogger("basketry")

# The main export files of baskets and profiles among the raw lines.
BASKET_FILE = "exports/all-stores/D.dat"
PROFILE_FILE = "exports/all-stores/U.dat"
# The main job's fixed parameters.
MAIN_SUPPORT = 0.092
MAIN_CONFIDENCE = 0.0


def _report(msg: str) -> None:
    log.warning(msg)


def _lines(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_table(spark, tables_dir, table)


def freq_lines(itemsets: DataFrame) -> DataFrame:
    """The ``Freq`` text of a mining result: items from least to most frequent, space-separated.

    Of equally frequent items the larger one comes first.
    """
    single = itemsets.where(F.size(ITEMS) == 1).select(F.col(ITEMS)[0].alias("item"), F.col("freq").alias("_n"))
    placed = itemsets.select(ITEMS, F.explode(ITEMS).alias("item")).join(single, "item")
    place = F.struct("_n", (-F.col("item").cast("long")).alias("_less"), "item")
    ordered = placed.groupBy(ITEMS).agg(F.array_sort(F.collect_list(place)).alias("_placed"))
    return ordered.select(F.array_join(F.transform("_placed", lambda x: x["item"].cast("string")), " ").alias("line"))


def mine_file(
    basket_lines: DataFrame, min_support: float = MAIN_SUPPORT, report: Callable[[str], None] = _report
) -> DataFrame:
    """Strictly read one basket file and return its frequent itemsets."""
    baskets = keep(L.strict_baskets(basket_lines))
    report(f"baskets read: {baskets.count()}")
    return keep(mine_by_sample(baskets, min_support))


def run_main_job(
    basket_lines: DataFrame,
    profile_lines: DataFrame,
    output_dir: str,
    min_support: float = MAIN_SUPPORT,
    min_confidence: float = MAIN_CONFIDENCE,
    report: Callable[[str], None] = _report,
) -> DataFrame:
    """Mine, derive rules, recommend and write ``Freq`` and ``Rec`` under ``output_dir``.

    Returns the recommendations (``profile_id``, ``rec`` with 0 for none).
    """
    spark = basket_lines.sparkSession
    freq_path, rec_path = f"{output_dir}/Freq", f"{output_dir}/Rec"
    refuse_existing(spark, freq_path, rec_path)
    profiles = keep(L.strict_profiles(profile_lines))
    itemsets = mine_file(basket_lines, min_support, report)
    profiles.count()  # validates every profile line before anything is written
    report(f"frequent itemsets: {itemsets.count()}")
    write_text_folder(freq_lines(itemsets), freq_path)
    rules = keep(association_rules(itemsets, min_confidence))
    recs = keep(recommend(profiles, rules, default=0))
    write_text_folder(recs.select("profile_id", F.col("rec").alias("line")), rec_path, order="profile_id")
    return recs


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file as ``source``, ``line_no`` from 0 and ``line``."""
    lines = read_text_folder(spark, path, any_line_end=True)
    return lines.select(F.lit(path).alias("source"), F.col("line_index").alias("line_no"), "line")


def run_pipeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_support: float = MAIN_SUPPORT,
    min_confidence: float = MAIN_CONFIDENCE,
) -> DataFrame:
    """The main job on text files: ``D.dat`` and ``U.dat`` in, ``Freq`` and ``Rec`` out.

    ``output_dir`` must not exist yet. Returns the recommendations; a profile's id
    is its line's place in ``U.dat``, from 0.
    """
    refuse_existing(spark, output_dir)
    baskets, profiles = (keep(read_lines(spark, f"{input_dir}/{name}")) for name in ("D.dat", "U.dat"))
    return run_main_job(baskets, profiles, output_dir, min_support, min_confidence)


def mine_and_recommend(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The main job on the stored raw lines: one recommendation per profile line."""
    out = output_dir or scratch_path(spark, "main-job")
    return run_main_job(
        L.one_source(_lines(spark, tables_dir, "basket_lines"), BASKET_FILE),
        L.one_source(_lines(spark, tables_dir, "profile_lines"), PROFILE_FILE),
        out,
    )


def mine_basket_file(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mining half of the main job: write ``Freq`` and return every rule with its rank."""
    out = output_dir or scratch_path(spark, "mining-job")
    refuse_existing(spark, f"{out}/Freq")
    itemsets = mine_file(L.one_source(_lines(spark, tables_dir, "basket_lines"), BASKET_FILE))
    write_text_folder(freq_lines(itemsets), f"{out}/Freq")
    return rank_rules(association_rules(itemsets, MAIN_CONFIDENCE))


def write_itemsets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the basket file's ``Freq`` folder and return its lines with their position."""
    out = output_dir or scratch_path(spark, "itemsets")
    refuse_existing(spark, f"{out}/Freq")
    itemsets = mine_file(L.one_source(_lines(spark, tables_dir, "basket_lines"), BASKET_FILE))
    write_text_folder(freq_lines(itemsets), f"{out}/Freq")
    return read_text_folder(spark, f"{out}/Freq").withColumnRenamed("line_index", "position")


def write_recommendations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the main job and return the ``Rec`` folder's lines with their position."""
    out = output_dir or scratch_path(spark, "recommendations")
    mine_and_recommend(spark, tables_dir, out)
    return read_text_folder(spark, f"{out}/Rec").withColumnRenamed("line_index", "position")


def save_rules_table(rules: DataFrame, path: str) -> DataFrame:
    """Store rules as a Parquet table at ``path`` (never over an existing one) and read them back."""
    spark = rules.sparkSession
    refuse_existing(spark, path)
    rules.select("antecedent", "consequent", "confidence").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def save_rules(spark: SparkSession, tables_dir: str, rules_path: str | None = None) -> DataFrame:
    """Mine the basket file and store its rules so scoring can run as a separate job."""
    path = rules_path or scratch_path(spark, "rules")
    itemsets = mine_file(L.one_source(_lines(spark, tables_dir, "basket_lines"), BASKET_FILE))
    return save_rules_table(association_rules(itemsets, MAIN_CONFIDENCE), path)


def save_rules_by_source(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.05,
    at_least: int = 10,
) -> DataFrame:
    """Mine each basket file on its own and store all their rules as one table.

    An itemset needs ``at_least`` lines of its file besides the support, so that short
    files don't make a rule of every chance pair. Malformed lines go to a table of their own.
    """
    out = output_dir or scratch_path(spark, "rules-by-source")
    refuse_existing(spark, f"{out}/rules")
    baskets, bad = L.lenient_baskets(_lines(spark, tables_dir, "basket_lines"))
    bad.select("source", "line_no").write.mode("errorifexists").parquet(f"{out}/quarantine")
    itemsets = keep(mine(baskets, min_support, by=["source"], key=["line_no"], at_least=at_least).itemsets())
    association_rules(itemsets, MAIN_CONFIDENCE, by=["source"]).write.mode("errorifexists").parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


def score_profiles_file(rules: DataFrame, profile_lines: DataFrame, output_dir: str) -> DataFrame:
    """Scoring half of the main job: recommend from stored rules and write ``Rec``."""
    spark = rules.sparkSession
    rec_path = f"{output_dir}/Rec"
    refuse_existing(spark, rec_path)
    profiles = keep(L.strict_profiles(profile_lines))
    profiles.count()  # validates every profile line before anything is written
    recs = keep(recommend(profiles, rules, default=0))
    write_text_folder(recs.select("profile_id", F.col("rec").alias("line")), rec_path, order="profile_id")
    return recs


def score_saved_rules(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the basket file's rules, then score the profile file from the stored table."""
    rules_path = scratch_path(spark, "rules")
    save_rules(spark, tables_dir, rules_path)
    stored = spark.read.parquet(rules_path)
    out = output_dir or scratch_path(spark, "scoring-job")
    return score_profiles_file(stored, L.one_source(_lines(spark, tables_dir, "profile_lines"), PROFILE_FILE), out)


def store_of(source: Column | str) -> Column:
    """The store in a file's path: its second part, between slashes; null for a path without one."""
    found = F.regexp_extract(source, "^[^/]*/([^/]*)/", 1)
    return F.when(F.regexp_like(source, F.lit("^[^/]*/[^/]*/")), found)


def score_by_store(rules: DataFrame, profiles: DataFrame) -> DataFrame:
    """Recommend to each profile from the rules of its own store; 0 when none applies.

    ``rules`` come from several basket files (``source``), ``profiles`` from several profile
    files. Each item is taken together with its store, so a rule can only meet profiles of the
    store it was mined in. All basket files of a store count, each rule with its own confidence.
    """

    span, least = 1 << 32, -(1 << 31)

    def in_store(item: Column) -> Column:
        """Store and item as one number; a store's items keep their order."""
        return F.coalesce("_number", F.lit(0)) * span + (item.cast("long") - least)

    rules = rules.withColumn("_store", store_of("source")).where(F.col("_store").isNotNull())
    # Numbering takes one task, but there is only a row for each store.
    stores = rules.select("_store").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_store")).cast("long"))
    stores = keep(stores)
    local_rules = rules.join(stores, "_store").select(
        F.transform("antecedent", in_store).alias("antecedent"), in_store(F.col("consequent")).alias("consequent"), "confidence"
    )
    local_profiles = profiles.withColumn("_store", store_of("source")).join(stores, "_store", "left").select(
        "source", "profile_id", F.transform(ITEMS, in_store).alias(ITEMS)
    )
    # Profiles of a store stand together, so that they are tried against few rules of others.
    recs = recommend(local_profiles.sortWithinPartitions("source"), undominated_rules(local_rules), keep_columns=["source"])
    rec = (F.pmod("rec", F.lit(span)) + least).cast("int")
    return recs.select("source", "profile_id", F.coalesce(rec, F.lit(0)).alias("rec"))


def score_profiles_by_store(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the rules of every basket file, then score each profile line from its own store's rules.

    Writes the recommendations as a table, and the malformed profile lines as another.
    """
    out = output_dir or scratch_path(spark, "scores-by-store")
    refuse_existing(spark, f"{out}/recommendations")
    save_rules_by_source(spark, tables_dir, f"{out}/mined")
    stored = spark.read.parquet(f"{out}/mined/rules")
    checked = keep(L.validated_lines(_lines(spark, tables_dir, "profile_lines"), as_set=True))
    L.quarantine(checked).select("source", "line_no").write.mode("errorifexists").parquet(f"{out}/quarantine")
    profiles = checked.where("valid").select("source", F.col("line_no").alias("profile_id"), ITEMS)
    score_by_store(stored, profiles).write.mode("errorifexists").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basket file as ``line_no`` and its items in line order; fails on malformed lines."""
    baskets = keep(L.strict_items(L.one_source(_lines(spark, tables_dir, "basket_lines"), BASKET_FILE)))
    _report(f"baskets read: {baskets.count()}")
    return baskets.orderBy("line_no")


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile file as ``profile_id`` (line number) and its item set; fails on malformed lines."""
    # Written before it is returned, so that even the first rows come only from a file without faults.
    return keep(L.strict_profiles(L.one_source(_lines(spark, tables_dir, "profile_lines"), PROFILE_FILE)))


def number_profile_file_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the profile file as text in several files and read it back with dense line numbers."""
    lines = L.one_source(_lines(spark, tables_dir, "profile_lines"), PROFILE_FILE).select("line_no", "line")
    return number_file_lines(spark, lines, output_dir or scratch_path(spark, "profile-file"))


def _validate(spark: SparkSession, lines: DataFrame, as_set: bool, output_dir: str) -> DataFrame:
    checked = keep(L.validated_lines(lines, as_set=as_set))
    checked.where("valid").select("source", "line_no", ITEMS).write.mode("errorifexists").parquet(f"{output_dir}/valid")
    L.quarantine(checked).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    return checked


def validate_basket_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every basket line; write valid baskets and quarantined lines as tables."""
    out = output_dir or scratch_path(spark, "basket-lines")
    checked = _validate(spark, _lines(spark, tables_dir, "basket_lines"), False, out)
    return checked.select("source", "line_no", "valid", ITEMS)


def validate_profile_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every profile line; write valid profiles (as sets) and quarantined lines."""
    out = output_dir or scratch_path(spark, "profile-lines")
    checked = _validate(spark, _lines(spark, tables_dir, "profile_lines"), True, out)
    return checked.select("source", F.col("line_no").alias("profile_id"), "valid", ITEMS)


def mine_all_basket_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, min_support: float = 0.02
) -> DataFrame:
    """Mine every basket file together, quarantining malformed lines; writes the itemsets table."""
    out = output_dir or scratch_path(spark, "all-files")
    baskets, bad = L.lenient_baskets(_lines(spark, tables_dir, "basket_lines"))
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    itemsets = mine_by_sample(keep(baskets), min_support)
    itemsets.write.mode("errorifexists").parquet(f"{out}/itemsets")
    return spark.read.parquet(f"{out}/itemsets")


def frequent_itemsets_per_source(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.05,
    min_lines: int = 200,
) -> DataFrame:
    """Mine each basket file on its own, for files with at least ``min_lines`` valid lines."""
    out = output_dir or scratch_path(spark, "per-source")
    baskets, bad = L.lenient_baskets(_lines(spark, tables_dir, "basket_lines"))
    bad.select("source", "line_no").write.mode("errorifexists").parquet(f"{out}/quarantine")
    sizes = baskets.groupBy("source").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_lines)
    eligible = baskets.join(sizes.select("source"), "source", "left_semi")
    mined = mine(eligible, min_support, by=["source"], key=["line_no"])
    return mined.itemsets()


def recommend_all_profile_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every valid line of every profile file against the main basket file's rules.

    Writes one ``Rec`` folder per source (``source=...`` sub-folders), each
    with one integer per valid line in line order, and the quarantined lines.
    """
    out = output_dir or scratch_path(spark, "all-profiles")
    refuse_existing(spark, f"{out}/Rec")
    itemsets = mine_file(L.one_source(_lines(spark, tables_dir, "basket_lines"), BASKET_FILE))
    rules = keep(association_rules(itemsets, MAIN_CONFIDENCE))
    checked = keep(L.validated_lines(_lines(spark, tables_dir, "profile_lines"), as_set=True))
    L.quarantine(checked).select("source", "line_no").write.mode("errorifexists").parquet(f"{out}/quarantine")
    profiles = checked.where("valid").select("source", F.col("line_no").alias("profile_id"), ITEMS)
    recs = keep(recommend(profiles, rules, default=0, keep_columns=["source"]))
    (
        recs.repartitionByRange("source", "profile_id")
        .sortWithinPartitions("source", "profile_id")
        .select("source", F.col("rec").cast("string").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("source")
        .text(f"{out}/Rec")
    )
    return recs.select("source", "profile_id", "rec")
