"""Each traffic-log query equals its plain SQL statement, on regular and on odd tables."""

import pytest

from strata.plans import traffic as T
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = {
    "traffic_totals": (T.run_traffic_totals, T.PHONE_TOTALS_SQL),
    "scan_traffic_log": (T.run_scan_traffic_log, T.PARSED_GOOD_LINES_SQL),
    "traffic_bad_lines": (T.run_traffic_bad_lines, T.UNPARSABLE_LINES_SQL),
    "agg_sum_by_key": (T.run_totals_by_status, T.TOTALS_BY_STATUS_SQL),
    "split_fields": (T.run_split_fields, T.LINE_FIELDS_SQL),
    "field_at": (T.run_field_at, T.FIELDS_BY_POSITION_SQL),
    "parse_long": (T.run_parse_long, T.STRICT_UPLOAD_SQL),
    "format_traffic": (T.run_format_traffic, T.TRAFFIC_REPORT_SQL),
    "sort_by_key": (T.run_sort_by_key, T.TOTALS_IN_PHONE_ORDER_SQL),
    "traffic_domain_totals": (T.run_domain_totals, T.DOMAIN_TOTALS_SQL),
    "traffic_sessions": (T.run_sessions, T.SESSIONS_SQL),
    "traffic_top_phones": (T.run_traffic_top_phones, T.TOP_PHONES_SQL),
    "arithmetic": (T.run_phone_measures, T.PHONE_MEASURES_SQL),
    "traffic_hourly_windows": (T.run_hourly_windows, T.HOURLY_WINDOWS_SQL),
    "traffic_log_word_count": (T.run_token_counts, T.LOG_TOKEN_COUNTS_SQL),
    "traffic_status_mix": (T.run_status_mix, T.STATUS_MIX_SQL),
}
ORDERED = {"sort_by_key", "traffic_top_phones"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    root = data_dir(folder)
    got = spark_rows(run(spark, root))
    want = duckdb_rows(root, sql)
    assert_same_rows(got, want, ordered=name in ORDERED)
