"""Each job with a DuckDB statement of its result must agree with it, on the regular
tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tabstudy.plans import evaluation_jobs as ev
from tabstudy.plans import feature_jobs as fe
from tabstudy.plans import profile_jobs as pr
from tests.conftest import assert_same_as_sql

CASES = [
    (pr.clan_row_count, pr.ROW_COUNT_SQL),
    (pr.clan_binarize_flag, pr.BINARIZE_FLAG_SQL),
    (pr.clan_binarize_category, pr.BINARIZE_CATEGORY_SQL),
    (pr.clan_drop_columns, pr.DROP_COLUMNS_SQL),
    (pr.clan_cast_integers, pr.CAST_INTEGERS_SQL),
    (pr.clan_impute_mean, pr.IMPUTE_MEAN_SQL),
    (pr.clan_impute_mode, pr.IMPUTE_MODE_SQL),
    (pr.clan_column_mode, pr.COLUMN_MODE_SQL),
    (pr.clan_clean_table, pr.CLEAN_TABLE_SQL),
    (pr.clan_filter_null_rows, pr.FILTER_NULL_ROWS_SQL),
    (pr.clan_drop_null_rows, pr.DROP_NULL_ROWS_SQL),
    (pr.clan_null_counts, pr.NULL_COUNTS_SQL),
    (pr.clan_value_counts, pr.VALUE_COUNTS_SQL),
    (pr.clan_missing_share, pr.MISSING_SHARE_SQL),
    (pr.clan_column_means, pr.COLUMN_MEANS_SQL),
    (pr.clan_distinct_counts, pr.DISTINCT_COUNTS_SQL),
    (pr.clan_high_cardinality_columns, pr.HIGH_CARDINALITY_COLUMNS_SQL),
    (pr.clan_group_means, pr.GROUP_MEANS_SQL),
    (pr.clan_preview_rows, pr.PREVIEW_ROWS_SQL),
    (pr.clan_latest_snapshot, pr.LATEST_SNAPSHOT_SQL),
    (pr.clan_snapshot_repeats, pr.SNAPSHOT_REPEATS_SQL),
    (pr.clan_type_share_by_day, pr.TYPE_SHARE_BY_DAY_SQL),
    (pr.clan_high_performer_traits, pr.HIGH_PERFORMER_TRAITS_SQL),
    (ev.type_area_under_roc, ev.AREA_UNDER_ROC_SQL),
    (fe.clan_train_test_split, fe.TRAIN_TEST_SPLIT_SQL),
    (fe.clan_kfold_assign, fe.KFOLD_ASSIGN_SQL),
    (fe.clan_index_skip, fe.INDEX_SKIP_SQL),
    (fe.clan_index_keep, fe.INDEX_KEEP_SQL),
    (fe.clan_index_vocabulary, fe.INDEX_VOCABULARY_SQL),
    (fe.clan_hash_features, fe.HASH_FEATURES_SQL),
    (fe.clan_encode_by_cardinality, fe.ENCODE_BY_CARDINALITY_SQL),
    (fe.clan_encoded_table, fe.ENCODED_TABLE_SQL),
    (fe.clan_select_features, fe.SELECT_FEATURES_SQL),
    (fe.clan_assemble_features, fe.ASSEMBLE_FEATURES_SQL),
    (fe.clan_slot_cardinality, fe.SLOT_CARDINALITY_SQL),
    (fe.clan_standard_scale, fe.STANDARD_SCALE_SQL),
    (fe.clan_scaler_statistics, fe.SCALER_STATISTICS_SQL),
    (fe.clan_vector_slot, fe.VECTOR_SLOT_SQL),
    (fe.clan_feature_slot_probe, fe.FEATURE_SLOT_PROBE_SQL),
    (ev.type_accuracy, ev.ACCURACY_SQL),
    (ev.type_weighted_f1, ev.WEIGHTED_F1_SQL),
    (ev.type_weighted_recall, ev.WEIGHTED_RECALL_SQL),
    (ev.type_confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.type_confusion_counts, ev.CONFUSION_COUNTS_SQL),
    (ev.trophy_rmse, ev.RMSE_SQL),
    (ev.scored_model_comparison, ev.MODEL_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_regular_tables(spark, small_dir, job, sql):
    assert_same_as_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), odd_dir, sql)


def test_cleaned_table_is_stored_and_complete(spark, small_dir):
    out = pr.clan_cleaned_table(spark, small_dir)
    assert_same_as_sql(out, small_dir, pr.CLEANED_CLAN_TABLE_SQL)
    n = out.count()
    again = pr.clan_cleaned_table(spark, small_dir)
    assert again.count() == n
