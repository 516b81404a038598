"""CSV round trip of awkward text, and properties of the physical plans."""

import tempfile

from occurlab.plans.master import (MASTER_COLUMNS, RawTables, build_master, derived_once, master_rows, master_table,
                                   with_texts)
from occurlab.sources.csv_io import export_catalog, read_csv, write_csv


def test_csv_round_trip_keeps_every_byte(spark):
    # made-up awkward values for the test
    rows = [(1, None), (2, ""), (3, "  lead and trail  "), (4, 'say "hi", ok'),
            (5, "a\r\nb\rc\nd"), (6, "back\\slash \\N"), (7, "Straße ’x’ 東京"), (8, '""'),
            (9, "\t tab"), (10, "#not a comment")]
    df = spark.createDataFrame(rows, "id int, s string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == rows


def _plan_text(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_master_plan_has_no_python_and_prunes_columns(spark, sf_dir):
    plan = _plan_text(build_master(RawTables.load(spark, sf_dir)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "Location" in block]
    aircraft = [b for b in scans if "aircraft.parquet" in b]
    injury = [b for b in scans if "injury.parquet" in b]
    assert aircraft and injury
    # only the columns the build uses are read
    assert all("aircraft_key" not in b.split("ReadSchema")[1] for b in aircraft + injury)
    assert all("injury_level" not in b.split("ReadSchema")[1] for b in injury)


def test_master_plan_runs_in_whole_stage_code_generation(spark, odd_dir):
    df = build_master(RawTables.load(spark, odd_dir))
    df.collect()
    plan = _plan_text(df)  # after execution the adaptive plan is final
    assert "isFinalPlan=true" in plan and "codegen id" in plan


def test_export_catalog_exports_base_tables_only(spark):
    spark.createDataFrame([(1, "a")], "id int, s string").write.mode("overwrite").saveAsTable(
        "export_probe_table")
    spark.createDataFrame([(2,)], "id int").createOrReplaceTempView("export_probe_view")
    out = tempfile.mkdtemp(prefix="export-")
    manifest = {r["table_name"]: (r["rows"], r["status"]) for r in export_catalog(spark, out).collect()}
    assert manifest.get("export_probe_table") == (1, "ok")
    assert "export_probe_view" not in manifest


def test_line_reductions_combine_before_the_shuffle(spark, sf_dir):
    from occurlab.plans.master import injury_totals
    from occurlab.sources.raw import read_table

    import re

    plan = _plan_text(injury_totals(read_table(spark, sf_dir, "injury")))
    # node details are numbered from the scan upwards: the partial sum (which pre-combines a hot
    # event's lines inside each partition) must come before the exchange on ev_id
    nodes = {int(m.group(1)): m.group(0) for m in re.finditer(r"\((\d+)\) [^\n]*(?:\n(?!\(\d+\)).*)*", plan)}
    partial = min(n for n, text in nodes.items() if "HashAggregate" in text and "partial_sum" in text)
    exchange = min(n for n, text in nodes.items() if text.startswith(f"({n}) Exchange"))
    assert partial < exchange


def _shuffles(df):
    """The operators of a plan that shuffle, each with its columns and its key."""
    return [part for part in _plan_text(df).split("\n\n") if ") Exchange" in part and "Arguments" in part]


def test_imputations_shuffle_no_narrative_text(spark, sf_dir):
    from occurlab.plans.master import (MASTER_COLUMNS, RawTables, build_master, master_rows, master_table,
                                   with_texts)

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        by_model = [s for s in _shuffles(build_master(RawTables.load(spark, sf_dir)))
                    if "hashpartitioning(acft_model" in s]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert by_model and not any("narr_cause" in s for s in by_model)


def test_texts_join_the_master_rows_without_being_sorted(spark, sf_dir):
    rows = master_rows(spark, sf_dir)
    narratives = RawTables.load(spark, sf_dir).narratives
    whole = with_texts(rows, narratives)
    plan = _plan_text(whole)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert "narr_cause" not in rows.columns and whole.columns == list(MASTER_COLUMNS)
    table = master_table(spark, sf_dir)
    assert whole.exceptAll(table).isEmpty() and table.drop("narr_cause").exceptAll(rows).isEmpty()
    assert table.count() == rows.count()


def test_derived_tables_are_made_once_until_an_export_changes(spark, tmp_path):
    for name in ("occurrences", "aircraft", "injury", "narratives", "stop_terms"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    made = []

    def words():
        return derived_once(spark, str(tmp_path), "words", lambda: made.append(1) or len(made), also=("stop_terms",))

    assert [words(), words()] == [1, 1]
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/stop_terms.parquet")
    assert words() == 2
