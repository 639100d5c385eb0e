"""Runnable jobs: each takes a SparkSession and the folder of the raw tables.

A job reads ``crashes``, ``vehicles`` and ``persons`` (``<data_dir>/<name>.parquet``),
runs one analysis over the whole tables and returns its result as a DataFrame.
Jobs that also write tables put them under ``out_dir``, by default a folder
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import audit, decomposition, features, sampling
from crashlens.operators import models as ml
from crashlens.plans import consistency, exploration, model_choice, models, outlook, patterns, people, places
from crashlens.sources import csv
from crashlens.operators.dedup import first_per_key, latest_per_key
from crashlens.operators.profile import fill_nulls_by_type
from crashlens.plans import reports
from crashlens.plans.cleaning import cleaned_collisions, joined_columns, null_count_table, plan_cleaning
from crashlens.functions.dates import hour_of_day, parse_crash_date, weekday_name, weekday_order, year_of
from crashlens.functions.labels import recode_label
from crashlens.functions.text import group_label
from crashlens.functions.text import row_text as build_row_text
from crashlens.schema import ONEHOT_PREDICTORS, OUTCOME, PUBLISHED_HEADINGS, RAW_SCHEMAS
from crashlens.sources.tables import read_raw_tables, read_table, table_path, work_dir
from crashlens.streaming import feed


# ---------------------------------------------------------------- helpers


def raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir)


def _job_dir(spark: SparkSession, name: str, source: str, out_dir: str | None) -> str:
    """Where a job writes: ``out_dir``, or a folder of its own for each source."""
    return out_dir or work_dir(spark, name, hashlib.sha1(source.encode()).hexdigest()[:12])


def cleaned(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The cleaned table, restricted to ``columns`` when given."""
    return cleaned_collisions(raw(spark, data_dir), only_columns=columns)


def _materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result read several times (reliable checkpoint
    in the session's shared checkpoint folder)."""
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- cleaning


def clean_collisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three raw tables into one null-free row per crash.

    Writes, replacing earlier output: the cleaned table, the sentinel share
    and kept flag per column, row and column counts per stage, and null
    counts before and after filling.  Returns the cleaned table as written.
    """
    out_dir = _job_dir(spark, "clean_collisions", data_dir, out_dir)
    cleaning = plan_cleaning(raw(spark, data_dir))
    cleaning.rollup = _materialized(cleaning.rollup)
    before = cleaning.deduplicated()
    after = fill_nulls_by_type(before)
    after.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    written = spark.read.parquet(f"{out_dir}/cleaned")
    cleaning.sentinel_share_table(spark).write.mode("overwrite").parquet(f"{out_dir}/sentinel_share")
    cleaning.shape_table(spark).write.mode("overwrite").parquet(f"{out_dir}/table_shape")
    null_count_table(cleaning, before, written).write.mode("overwrite").parquet(f"{out_dir}/null_counts")
    return written


def multiway_join(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlens.operators.joins import multiway_join as join

    t = raw(spark, data_dir)
    return join([t["crashes"], t["vehicles"], t["persons"]], "collision_id")


def sentinel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_cleaning(raw(spark, data_dir)).sentinel_share_table(spark)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_cleaning(raw(spark, data_dir)).shape_table(spark)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaning = plan_cleaning(raw(spark, data_dir))
    cleaning.rollup = _materialized(cleaning.rollup)
    before = cleaning.deduplicated()
    return null_count_table(cleaning, before, fill_nulls_by_type(before))


def preview_collisions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return cleaned(spark, data_dir).orderBy("collision_id").limit(n)


def latest_crash_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(read_table(spark, data_dir, "crashes"), "collision_id", "ingested_at")


def first_vehicle_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_key(read_table(spark, data_dir, "vehicles"), "collision_id", "unique_id")


def fill_nulls_by_type_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_nulls_by_type(read_table(spark, data_dir, "crashes"))


def parse_crash_times(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_crash_version(spark, data_dir).select("collision_id", "crash_date", "crash_time")
    d = parse_crash_date("crash_date")
    return latest.select(
        "collision_id",
        hour_of_day("crash_time").alias("hour"),
        weekday_name(d).alias("day_of_week"),
        weekday_order(d).alias("day_order"),
        year_of(d).alias("year"),
    )


def persons_with_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person record beside its crash and vehicle."""
    return people.persons_with_vehicle(*read_raw_tables(spark, data_dir).values())


def late_report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes of each month that will be known in the end."""
    return outlook.late_report_projection(read_table(spark, data_dir, "crashes"))


def crash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per borough and day: the last four weeks and the next four."""
    return outlook.crash_forecast(read_table(spark, data_dir, "crashes"))


# ---------------------------------------------------------------- audits


def exact_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.exact_repeat_audit(raw(spark, data_dir))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw(spark, data_dir)
    return audit.referential_integrity_audit(t["crashes"], t["vehicles"], t["persons"])


def raw_crash_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every crash version; write accepted and quarantined rows."""
    out_dir = _job_dir(spark, "raw_crash_validation", data_dir, out_dir)
    checked = _materialized(audit.validate_crashes(read_table(spark, data_dir, "crashes")))
    checked.where("valid").drop("valid", "reason").write.mode("overwrite").parquet(f"{out_dir}/accepted")
    checked.where("not valid").drop("valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return checked.select("collision_id", "ingested_at", "valid", "reason")


def casualty_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose reported casualties disagree with their person records."""
    return consistency.casualty_reconciliation(
        read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "persons")
    )


def crash_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later version of a crash changed, value by value."""
    return consistency.crash_change_log(read_table(spark, data_dir, "crashes"))


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where crashes cluster more than chance would explain."""
    return places.crash_hotspots(read_table(spark, data_dir, "crashes"))


def borough_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borough of crashes that lack one, from the nearest crash that has one."""
    return places.borough_from_location(read_table(spark, data_dir, "crashes"))


# ---------------------------------------------------------------- reports


def _report_input(spark, data_dir, name):
    return cleaned(spark, data_dir, reports.REPORT_COLUMNS[name])


def crashes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_hour(_report_input(spark, data_dir, "hour"))


def crashes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_weekday(_report_input(spark, data_dir, "weekday"))


def crashes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_year(_report_input(spark, data_dir, "year"))


def crashes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_borough(_report_input(spark, data_dir, "borough"))


def crashes_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_zipcode(_report_input(spark, data_dir, "zipcode"))


def crashes_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_vehicle_type(_report_input(spark, data_dir, "vehicle_type"))


def crashes_by_driver_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_driver_demographic(_report_input(spark, data_dir, "driver_demographic"))


def demographic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demographic_labels(crashes_by_driver_demographic(spark, data_dir))


def crashes_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_weekday_hour(cleaned(spark, data_dir, ["crash_date", "crash_time"]))


def crashes_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crashes_by_borough_year(cleaned(spark, data_dir, ["borough", "crash_date"]))


def yearly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_running_total(crashes_by_year(spark, data_dir))


def zipcode_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zipcode_share_of_total(crashes_by_zipcode(spark, data_dir))


def fatality_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(spark, data_dir, ["contributing_factor_vehicle_1", OUTCOME])
    return reports.fatality_rate_by(c, "contributing_factor_vehicle_1", "contributing_factor")


def fatality_rate_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fatality_rate_by(cleaned(spark, data_dir, ["vehicle_type", OUTCOME]), "vehicle_type")


def fatal_crash_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent combinations of categories and how much more often they end in a death."""
    return patterns.fatal_crash_patterns(onehot_model_input(spark, data_dir))


def approx_distinct_zip_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_zip_by_borough(cleaned(spark, data_dir, ["zip_code", "borough"]))


def approx_top_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_zipcodes(cleaned(spark, data_dir, ["zip_code"]))


def _all_report_columns():
    cols = []
    for names in reports.REPORT_COLUMNS.values():
        cols += [c for c in names if c not in cols]
    return cols


def report_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(spark, data_dir, _all_report_columns())
    return reports.report_peaks(c)


def collision_report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the seven menu reports once over the cleaned table, write each
    as its own table and return them together as (report, group_key, crash_count)."""
    out_dir = _job_dir(spark, "collision_report_suite", data_dir, out_dir)
    c = cleaned(spark, data_dir, _all_report_columns())
    out = None
    for name, table in reports.all_reports(c).items():
        path = f"{out_dir}/{name}"
        table.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).select(
            F.lit(name).alias("report"),
            group_label(reports.REPORT_KEYS[name]).alias("group_key"),
            F.col(reports.COUNT),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def injury_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned(spark, data_dir, [OUTCOME])
    by_text = c.where(F.col(OUTCOME).isNotNull()).groupBy(F.col(OUTCOME).alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    labelled = c.select(recode_label(OUTCOME).alias("label")).where("label is not null")
    by_label = labelled.groupBy(F.col("label").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    return by_text.select(F.lit("person_injury").alias("measure"), "value", "row_count").unionByName(
        by_label.select(F.lit("label").alias("measure"), "value", "row_count")
    )


# ---------------------------------------------------------------- model inputs and features


def _text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with the outcome and the columns of row documents only.

    Written once: printing a value names it many times, so the steps that
    clean it must not become part of that expression.
    """
    tables = raw(spark, data_dir)
    wanted = models.text_columns([c for _, c in joined_columns(tables)])
    return _materialized(cleaned_collisions(tables, only_columns=[OUTCOME], if_kept=wanted))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.text_model_input(_text_table(spark, data_dir))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialized(models.row_documents(_labelled(spark, data_dir)))


def text_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.text_model_input(cleaned(spark, data_dir, [OUTCOME])).select("collision_id", "label")


def row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.row_documents(_labelled(spark, data_dir))


def tokenize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokenize_rows(row_text(spark, data_dir), "collision_id")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.vocabulary(features.tokenize_rows(_documents(spark, data_dir), "collision_id"))


def _term_cells(spark: SparkSession, data_dir: str):
    docs = _documents(spark, data_dir)
    fitted = models.fit_text_features(docs)
    cells = _materialized(models.text_cells(docs, fitted))
    return docs, fitted, cells


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = features.tokenize_rows(_documents(spark, data_dir), "collision_id")
    return features.term_counts(tokens, features.vocabulary(tokens), "collision_id")


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = models.text_model_input(cleaned(spark, data_dir, [OUTCOME])).select("collision_id", "label")
    return models.downsample_majority(labelled)


def sample_exact(spark: SparkSession, data_dir: str, n: int = models.NEGATIVE_SAMPLE, seed: int = models.SEED) -> DataFrame:
    labelled = models.text_model_input(cleaned(spark, data_dir, [OUTCOME])).select("collision_id", "label")
    return sampling.sample_exact(labelled.where("label = 0"), n, seed, ["collision_id"]).select("collision_id")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = models.SEED) -> DataFrame:
    rows = downsample_majority(spark, data_dir)
    return sampling.seeded_permutation(rows, seed, ["collision_id"]).select("collision_id", "label", "position")


def split_random(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = models.SEED) -> DataFrame:
    rows = onehot_model_input(spark, data_dir)
    return sampling.split_random(rows, test_fraction, seed, ["collision_id"]).select("collision_id", "label", "is_test")


def split_stratified(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = models.SEED) -> DataFrame:
    rows = downsample_majority(spark, data_dir)
    return sampling.split_stratified(rows, "label", test_fraction, seed, ["collision_id"]).select(
        "collision_id", "label", "is_test"
    )


def onehot_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [*ONEHOT_PREDICTORS, OUTCOME]
    return models.onehot_model_input(cleaned(spark, data_dir, cols))


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_levels(onehot_model_input(spark, data_dir), ONEHOT_PREDICTORS)


def _onehot_cells(spark: SparkSession, data_dir: str):
    rows = onehot_model_input(spark, data_dir)
    levels = _materialized(features.one_hot_levels(rows, ONEHOT_PREDICTORS))
    cells = _materialized(features.one_hot_matrix(rows, "collision_id", ONEHOT_PREDICTORS, levels))
    return rows, levels, cells


def one_hot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = onehot_model_input(spark, data_dir)
    levels = features.one_hot_levels(rows, ONEHOT_PREDICTORS)
    return features.one_hot_matrix(rows, "collision_id", ONEHOT_PREDICTORS, levels)


def _singular_value_table(spark, svd) -> DataFrame:
    rows = [(i + 1, float(v)) for i, v in enumerate(svd.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")


def onehot_truncated_svd(spark: SparkSession, data_dir: str, k: int = models.ONEHOT_COMPONENTS) -> DataFrame:
    rows, levels, cells = _onehot_cells(spark, data_dir)
    svd = decomposition.truncated_svd(cells, "collision_id", "feature_index", "value", levels.count(), k)
    return _singular_value_table(spark, svd)


def onehot_model_components(spark: SparkSession, data_dir: str, k: int = models.ONEHOT_COMPONENTS) -> DataFrame:
    rows, levels, cells = _onehot_cells(spark, data_dir)
    svd = decomposition.truncated_svd(cells, "collision_id", "feature_index", "value", levels.count(), k)
    return decomposition.project(cells, "collision_id", "feature_index", "value", svd.basis, rows=rows)


def truncated_svd(spark: SparkSession, data_dir: str, k: int = models.TEXT_COMPONENTS) -> DataFrame:
    docs, fitted, cells = _term_cells(spark, data_dir)
    svd = decomposition.truncated_svd(cells, "collision_id", "term_index", "term_count", fitted.n_terms, k)
    return _singular_value_table(spark, svd)


def svd_row_scores(spark: SparkSession, data_dir: str, k: int = models.TEXT_COMPONENTS) -> DataFrame:
    docs, fitted, cells = _term_cells(spark, data_dir)
    svd = decomposition.truncated_svd(cells, "collision_id", "term_index", "term_count", fitted.n_terms, k)
    return decomposition.project(cells, "collision_id", "term_index", "term_count", svd.basis, rows=docs)


def _text_pca(docs: DataFrame, fitted: models.TextFeatures, cells: DataFrame, k: int | None = None):
    return decomposition.pca(cells, "collision_id", "term_index", "term_count", fitted.n_terms, docs.count(), k)


def pca_explained_variance(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Variance of all components, or of the ``k`` leading ones."""
    return exploration.explained_variance_table(spark, _text_pca(*_term_cells(spark, data_dir), k))


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, fitted, cells = _term_cells(spark, data_dir)
    return exploration.feature_covariance_table(cells, fitted.vocab, fitted.n_terms, docs.count())


def score_covariance(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    docs, fitted, cells = _term_cells(spark, data_dir)
    basis = _text_pca(docs, fitted, cells, k).components
    return decomposition.score_covariance(cells, "collision_id", "term_index", "term_count", basis, docs)


def pca_loadings(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    docs, fitted, cells = _term_cells(spark, data_dir)
    return exploration.loadings_table(spark, _text_pca(docs, fitted, cells, k), fitted.vocab)


def pca_exploration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class counts, explained variance, covariance and loadings of the text
    features; writes all four tables and returns the explained variance."""
    out_dir = _job_dir(spark, "pca_exploration", data_dir, out_dir)
    injury_class_counts(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/class_counts")
    docs, fitted, cells = _term_cells(spark, data_dir)
    result = _text_pca(docs, fitted, cells)
    covariance = exploration.feature_covariance_table(cells, fitted.vocab, fitted.n_terms, docs.count())
    covariance.write.mode("overwrite").parquet(f"{out_dir}/feature_covariance")
    exploration.loadings_table(spark, result, fitted.vocab).write.mode("overwrite").parquet(f"{out_dir}/loadings")
    scores = decomposition.score_covariance(cells, "collision_id", "term_index", "term_count", result.components, docs)
    scores.write.mode("overwrite").parquet(f"{out_dir}/score_covariance")
    variance = exploration.explained_variance_table(spark, result)
    variance.write.mode("overwrite").parquet(f"{out_dir}/explained_variance")
    return spark.read.parquet(f"{out_dir}/explained_variance")


# ---------------------------------------------------------------- models


def _onehot_full_fit(spark: SparkSession, data_dir: str):
    """Fit on groups of equal rows, each weighted by its number of rows."""
    rows = onehot_model_input(spark, data_dir)
    levels = _materialized(features.one_hot_levels(rows, ONEHOT_PREDICTORS))
    groups = _materialized(
        rows.groupBy(*ONEHOT_PREDICTORS, "label").agg(F.min("collision_id").alias("group_id"), F.count(F.lit(1)).alias("n"))
    )
    cells = features.one_hot_matrix(groups, "group_id", ONEHOT_PREDICTORS, levels)
    weighted = groups.select("group_id", "label", F.col("n").alias("weight"))
    return rows, levels, ml.fit_cells(weighted, cells, "group_id", "feature_index", "value", levels.count())


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, levels, fitted = _onehot_full_fit(spark, data_dir)
    weights = decomposition.basis_table(spark, fitted.coefficients[:, None])
    named = levels.join(weights, "feature_index").select(F.col("feature_name").alias("feature"), F.col("weight").alias("coefficient"))
    return named.unionByName(spark.createDataFrame([("(intercept)", fitted.intercept)], named.schema))


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, levels, fitted = _onehot_full_fit(spark, data_dir)
    cells = features.one_hot_matrix(rows, "collision_id", ONEHOT_PREDICTORS, levels)
    return ml.score_cells(
        rows.select("collision_id"), cells, "collision_id", "feature_index", "value", fitted.coefficients, fitted.intercept
    )


def fatality_text_model_stratified(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classification report of the rebalanced text model on a stratified
    hold-out; the confusion matrix and accuracy are written beside it."""
    out_dir = _job_dir(spark, "fatality_text_model_stratified", data_dir, out_dir)
    ev = models.text_model(_text_table(spark, data_dir), stratified=True)
    ev.confusion.write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    ev.accuracy.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    return ev.report


def fatality_text_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The text model trained from the cleaned CSV export, random 80/20 split."""
    out_dir = _job_dir(spark, "fatality_text_model", data_dir, out_dir)
    exported = collisions_csv_export(spark, data_dir, f"{out_dir}/export")
    ev = models.text_model(_materialized(exported), stratified=False)
    ev.confusion.write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    ev.accuracy.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    return ev.report


def fatality_onehot_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion cells of the one-hot model on a 30% hold-out; accuracy is
    written beside them."""
    out_dir = _job_dir(spark, "fatality_onehot_model", data_dir, out_dir)
    ev = models.onehot_model(cleaned(spark, data_dir, [*ONEHOT_PREDICTORS, OUTCOME]))
    ev.accuracy.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    ev.report.write.mode("overwrite").parquet(f"{out_dir}/classification_report")
    return ev.confusion


def fatality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled cleaned crash with the rebalanced text model."""
    c = _text_table(spark, data_dir)
    ev = models.text_model(c, stratified=True)
    labelled = models.text_model_input(c)
    text = build_row_text(labelled, models.text_columns(labelled.columns))
    docs = labelled.select("collision_id", "label", text.alias("text"))
    return models.score_text(ev.classifier, docs).select("collision_id", "probability", "prediction")


def injury_severity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion counts of one model for all three injury outcomes; accuracy,
    and precision and recall per outcome, are written beside them."""
    out_dir = _job_dir(spark, "injury_severity_model", data_dir, out_dir)
    docs = _materialized(models.row_documents(_labelled(spark, data_dir), keep=[OUTCOME]))
    ev = model_choice.injury_severity_model(docs)
    ev.accuracy.write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    ev.per_outcome.write.mode("overwrite").parquet(f"{out_dir}/per_outcome")
    return ev.confusion


def text_component_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the fatal-outcome text model by number of components."""
    return model_choice.text_component_choice(_materialized(models.downsample_majority(_documents(spark, data_dir))))


# ---------------------------------------------------------------- sources and sinks


def collisions_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned table as CSV text (replacing earlier output) and
    return it read back with the cleaned schema."""
    out_dir = _job_dir(spark, "collisions_csv_export", data_dir, out_dir)
    table = cleaned(spark, data_dir)
    csv.write_csv(table, out_dir)
    return csv.read_csv(spark, out_dir, table.schema)


def clean_published_exports(spark: SparkSession, csv_root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three exports as the city publishes them (``<csv_root>/crashes``,
    ``vehicles`` and ``persons``, comma-separated under their published headings).

    Writes the loaded tables, the rows that could not be read with the reason,
    and the cleaned table as gzip-compressed comma-separated text under the
    published headings.
    """
    out_dir = _job_dir(spark, "clean_published_exports", csv_root, out_dir)
    tables = csv.ingest_raw_csv(spark, csv_root, f"{out_dir}/tables", RAW_SCHEMAS, PUBLISHED_HEADINGS)
    headings = {column: PUBLISHED_HEADINGS[table][column] for table, column in joined_columns(tables)}
    table = cleaned_collisions(tables)
    csv.write_csv(table.withColumnsRenamed(headings), f"{out_dir}/cleaned", compressed=True)
    return table


# ---------------------------------------------------------------- streaming


def streaming_latest_crash_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the crash feed into a latest-version table and return it.

    Runs until every file now in the feed is merged; a later call resumes
    from the streaming checkpoint and merges only new files.
    """
    source = table_path(data_dir, "crashes")
    return feed.latest_crash_versions(spark, source, _job_dir(spark, "streaming_latest_crash_versions", source, out_dir))


def streaming_crash_counts_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep (crash_day, crash_count) current as crash versions stream in:
    each crash counts once, under the date of its latest version."""
    source = table_path(data_dir, "crashes")
    return feed.crash_counts_by_day(spark, source, _job_dir(spark, "streaming_crash_counts_by_day", source, out_dir))


def clean_collisions_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned table of all records delivered so far; a later call reads
    only the files that arrived since."""
    sources = {name: table_path(data_dir, name) for name in RAW_SCHEMAS}
    folder = _job_dir(spark, "clean_collisions_incremental", data_dir, out_dir)
    cleaning = feed.current_cleaning(spark, sources, RAW_SCHEMAS, folder)
    cleaning.rollup = _materialized(cleaning.rollup)
    return cleaning.cleaned()
