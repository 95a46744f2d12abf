"""Report tables on a small case table with known answers, plus the
edge cases of each report."""

from __future__ import annotations

import pytest

from caselens.operators import clean, reports
from caselens.plans import jobs

# An exported case table made up for the test: cause, province, outcome, claim, judgment, rate.
SAMPLE = [
    ("租赁合同纠纷", "浙江", "原告胜诉", "8000", "8000", "1.00"),
    ("租赁合同纠纷", "浙江", "部分胜诉", "20000", "5000", "0.25"),
    ("租赁合同纠纷", "四川", "败诉", "60000", "0", "0.00"),
    ("劳动争议", "四川", "原告胜诉", "100000", "150000", "1.50"),
    ("", "", "无法判断", "", "", ""),
    ("服务合同纠纷", "浙江", "败诉", "700000", "70000", "0.10"),
    ("服务合同纠纷", "辽宁", "部分胜诉", "9999", "6000", "0.60"),
    ("租赁合同纠纷", "辽宁", "无法判断", "12000", "36000", "3.00"),
]


def _export(spark, rows):
    data = []
    for i, (cause, prov, outcome, claim, judg, rate) in enumerate(rows):
        data.append({c: "" for c in clean.EXPORT_COLUMNS} | {
            "cause": cause, "province": prov, "outcome": outcome, "claim_amount": claim,
            "judgment_amount": judg, "support_rate": rate, "source_file": f"f{i}.html", "exported_at": "x"})
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in clean.EXPORT_COLUMNS))


@pytest.fixture(scope="module")
def results(spark):
    return {k: v.collect() for k, v in jobs.analyze_cases(_export(spark, SAMPLE)).items()}


def test_top_causes(results):
    rows = [(r.rank, r.cause, r.n) for r in results["top_causes"]]
    assert rows[:2] == [(1, "租赁合同纠纷", 4), (2, "服务合同纠纷", 2)]
    assert {r[1:] for r in rows[2:]} == {("劳动争议", 1), ("(空)", 1)}


def test_province_counts(results):
    assert {r.province: r.n for r in results["province_counts"]} == {"浙江": 3, "四川": 2, "辽宁": 2, "(空)": 1}


def test_claim_bands(results):
    assert [r.n for r in results["claim_bands"]] == [2, 2, 1, 1, 1]
    assert [r.bucket for r in results["claim_bands"]] == ["0–1万", "1–5万", "5–10万", "10–50万", "50万+"]


def test_outcome_share(results):
    assert {r.outcome: (r.n, r.pct) for r in results["outcome_share"]} == dict.fromkeys(["原告胜诉", "部分胜诉", "败诉", "无法判断"], (2, 25.0))


def test_win_rates(results):
    by_cause = {r.cause: (r.n, r.win_rate) for r in results["win_rate_by_cause"]}
    assert by_cause == {"租赁合同纠纷": (3, 0.5), "劳动争议": (1, 1.0), "服务合同纠纷": (2, 0.25)}
    by_province = {r.province: (r.n, r.win_rate) for r in results["win_rate_by_province"]}
    assert by_province == {"浙江": (3, 0.5), "四川": (2, 0.5), "辽宁": (1, 0.5)}


def test_summary(results):
    got = {r.metric: r.value for r in results["support_rate_summary"]}
    assert got["有效条数"] == 7 and got["中位数"] == pytest.approx(0.60)
    assert got["均值"] == pytest.approx(6.45 / 7) and got["最小"] == 0.0 and got["最大"] == 3.0


def test_histogram(results):
    rows = results["support_rate_histogram"]
    assert [r.n for r in rows] == [3, 0, 1, 1, 0, 1, 1]
    assert rows[0].lo == 0.0 and rows[-1].hi == 2.0


def test_histogram_edges(spark):
    one = _export(spark, [("c", "p", "败诉", "1", "1", "1")])
    assert reports.support_rate_histogram(clean.case_measures(one)).count() == 0
    two = _export(spark, [("c", "p", "败诉", "1", "1", "1"), ("c", "p", "败诉", "1", "1", "1")])
    rows = reports.support_rate_histogram(clean.case_measures(two)).collect()
    assert [(r.bin_no, r.lo, r.hi, r.n) for r in rows] == [(1, 0.5, 1.0, 0), (2, 1.0, 1.5, 2)]


def test_empty_table(spark):
    empty = _export(spark, [])
    out = {k: v.collect() for k, v in jobs.analyze_cases(empty).items()}
    assert [r.n for r in out["claim_bands"]] == [0, 0, 0, 0, 0]
    summary = {r.metric: r.value for r in out["support_rate_summary"]}
    assert summary["有效条数"] == 0 and summary["均值"] is None
    assert out["win_rate_by_cause"] == [] and out["support_rate_histogram"] == []


def test_measure_parsing(spark):
    rows = [("c", "p", " 败诉 ", "1,200", "", "1,2"), ("c", "p", "None", "1，200", "", "nan"),
            ("c", "p", "部分胜诉", "1.89093e+06", "", "0.5"), ("c", "p", "原告胜诉", "-1", "", "2")]
    got = [(r.claim, r.rate, r.score) for r in clean.case_measures(_export(spark, rows)).collect()]
    assert got == [(1200.0, None, 0.0), (None, None, None), (1890930.0, 0.5, 0.5), (-1.0, 2.0, 1.0)]
    bands = [r.n for r in reports.claim_bands(clean.case_measures(_export(spark, rows))).collect()]
    assert bands == [1, 0, 0, 0, 1]


def test_clean_strings(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("None",), (" None ",), (" nan ",), ("NaT",), (" x ",)], "v string")
    got = [r.v for r in df.select(clean.clean_value(F.col("v")).alias("v")).collect()]
    assert got == ["", "None", "", "", "x"]


def test_single_steps_agree_with_measures(spark):
    df = _export(spark, SAMPLE)
    stepped = clean.score_outcomes(clean.label_blanks(clean.coerce_measures(df)))
    m = clean.case_measures(df)
    a = sorted((r.source_file, r.cause, r.province, r.claim, r.rate, r.score) for r in stepped.collect())
    b = sorted((r.source_file, r.cause_key, r.province_key, r.claim, r.rate, r.score) for r in m.collect())
    assert a == b


def test_export_batch_summary_and_court_levels(spark, sf01):
    import os

    import pandas as pd

    from caselens.plans import queries

    ce = pd.read_parquet(os.path.join(sf01, "case_export.parquet"))
    got = {r.exported_at: (r.n_rows, r.n_files, r.n_repeated_rows) for r in queries.export_batch_summary(spark, sf01).collect()}
    want = {}
    for at, g in ce.groupby("exported_at"):
        want[at] = (len(g), g.source_file.nunique(), len(g) - len(g.drop_duplicates()))
    assert got == want

    def level(c):
        c = c.strip() if isinstance(c, str) else ""
        if c in clean.NA_TOKENS or c == "":
            return "(空)"
        if "最高人民法院" in c:
            return "supreme"
        if "高级人民法院" in c:
            return "high"
        if "中级人民法院" in c:
            return "intermediate"
        return "basic" if c.endswith("人民法院") else "specialised"

    score = {"原告胜诉": 1.0, "部分胜诉": 0.5, "败诉": 0.0}
    ce["level"] = [level(c) if c not in clean.NA_TOKENS else "(空)" for c in ce.court]
    ce["score"] = [score.get(o.strip()) if isinstance(o, str) else None for o in ce.outcome]
    s = ce.dropna(subset=["score"]).groupby("level").score.agg(["count", "mean"])
    got = {r.court_level: (r.n, r.win_rate) for r in queries.win_rate_by_court_level(spark, sf01).collect()}
    assert set(got) == set(s.index)
    for k, row in s.iterrows():
        assert got[k][0] == row["count"] and abs(got[k][1] - row["mean"]) <= 5e-5


def test_claim_band_edges(spark):
    rows = [("c", "p", "败诉", v, "", "") for v in ("0", "10000", "500000", "-1", "9999.99", "inf")]
    got = [r.n for r in reports.claim_bands(clean.case_measures(_export(spark, rows))).collect()]
    assert got == [2, 1, 0, 0, 1]
