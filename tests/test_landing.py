import pytest

from stockyard.operators import landing as landed
from stockyard.plans import landing
from stockyard.schemas import BAR_COLUMNS, LANDING_LINES

CASES = [
    ("required_columns_check", landing.required_columns_check, ["source_file"]),
    ("clean_landed_files", landing.clean_landed_files, ["source_file", "line_no"]),
    ("clean_landed_files_file_order", landing.clean_landed_files_file_order, ["source_file", "line_no"]),
    ("null_counts_before_after", landing.null_counts_before_after, ["column_name"]),
    ("bulk_load_raw_bars", landing.bulk_load_raw_bars, ["source_file", "line_no"]),
    ("bulk_load_rejects", landing.bulk_load_rejects, ["source_file", "line_no"]),
    ("scoring_features", landing.scoring_features, ["source_file", "stock_symbol", "year"]),
    ("scoring_features_file_order", landing.scoring_features_file_order, ["source_file", "stock_symbol", "year"]),
    ("annual_insights_file_only", landing.file_only_insights, ["source_file", "stock_symbol", "year"]),
    ("history_append", landing.history_append, ["stock_symbol", "date"]),
    ("history_append_keep_duplicates", landing.history_append_keep_duplicates, ["source_file", "line_no"]),
]


def test_every_export_line_is_loaded_or_quarantined_once(spark):
    # Made-up export lines for the test, one per outcome.
    header = "date,open,high,low,close,adj_close,volume,file_name"
    texts = [
        header,
        "2001-01-02,1,2,0.5,1.5,1.5,100,AAA",
        "2001-01-03,1,2,0.5,1.5",
        "2001-02-30,1,2,0.5,1.5,1.5,100,AAA",
        "2001-01-04,1,2,0.5,1.5,1.5,100,",
        "2001-01-05,1,2,nan,1.5,1.5,100,AAA",
        "2001-01-08,inf,2,0.5,1.5,1.5,1200.0,AAA\r",
    ]
    rows = [(-5 + i, "exports/a.csv", i + 1, t) for i, t in enumerate(texts)]
    rows.append((100, "exports/notes.txt", 1, "not an export"))
    lines = spark.createDataFrame(rows, "line_id BIGINT, source_file STRING, line_no INT, line STRING")
    raw = spark.createDataFrame([(7, "2000-01-03")], "id BIGINT, date STRING")
    loaded, quarantine = landing.bulk_load(lines, raw)
    got = {r.line_no: r.id for r in loaded.collect()}
    assert sorted(got) == [2, 7]
    assert min(got.values()) > 7 and len(set(got.values())) == 2
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {3: "field_count", 4: "bad_date", 5: "missing_file_name", 6: "missing_value"}


def test_a_line_is_parsed_once(spark, capsys):
    # Made-up lines.  The condition on the date must not parse it a second time.
    lines = spark.createDataFrame([(1, "incoming/a.csv", 1, ",".join(BAR_COLUMNS)), (2, "incoming/a.csv", 2, "2020-01-02,1,2,1,2,2,10,AB")], LANDING_LINES)
    rows = landed.data_fields(lines, landed.header_checks(lines))
    landed.bar_values(rows).where("date IS NOT NULL").explain()
    assert capsys.readouterr().out.count("yyyy/M/d") == 1
