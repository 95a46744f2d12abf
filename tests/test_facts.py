"""The extraction rules on short texts made up for the test, each with the
answer worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselens.functions import rules

CASES = {
    "claim_amount": [
        ("诉讼请求：支付货款12,000元", 12000.0),
        ("诉讼请求：支付０元，另付３５.5元", 35.5),
        ("原告要求被告支付 800 元", 800.0),
        ("请求法院判令还款", None),
        ("被告欠款500元", None),
        ("诉讼请求见附件。" + "甲" * 1300 + "900元", None),
    ],
    "judgment_amount": [("判决如下：被告给付3，000元", 3000.0), ("被告应给付原告70元", 70.0), ("驳回起诉", None)],
    "outcome": [
        ("驳回原告的全部诉讼请求", "败诉"), ("对原告诉请予以全部支持", "原告胜诉"), ("本院部分支持原告", "部分胜诉"),
        ("驳回其他诉讼请求", "败诉"), ("本案审理终结", "无法判断"),
    ],
    "province": [("浙江省杭州市某法院", "浙江"), ("青海省海南藏族自治州某法院", "海南"), ("某互联网法院", None)],
    "trial_days": [
        ("立案日期：2024-12-31，判决日期：2025-01-10", 10), ("立案日期:2025-02-28 裁判日期:2025-02-27", -1),
        ("立案日期：2025-02-30，判决日期：2025-03-01", None), ("判决日期：2025-03-01", None),
    ],
    "defendant_absent": [("被告经传唤未到庭", "是"), ("被告委托代理人到庭", "否"), ("被告。缺席", "无法判断"), ("被告未缺席", "是")],
    "plaintiff_counsel": [("原告委托代理人张某，律师", "律师"), ("原告\n律师", "无法判断"), ("原告由公民代理", "公民代理"), ("无诉讼代理人", "无")],
    "public_notice": [("依法公告送达", "是"), ("公告 送达", "否")],
    "claim_snippet": [("甲诉讼请求：还款", "诉讼请求：还款"), ("还款", None)],
}


@pytest.mark.parametrize("rule", CASES)
def test_rule(spark, rule):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES[rule])], "i int, text string").coalesce(1)
    got = [r.v for r in df.select("i", getattr(rules, rule)(F.col("text")).alias("v")).orderBy("i").collect()]
    assert got == [want for _, want in CASES[rule]]


def test_support_rate(spark):
    rows = [(3.0, 1.0, 0.33), (100.0, 250.0, 2.5), (0.0, 5.0, None), (None, 5.0, None), (8.0, 1.0, 0.12)]
    df = spark.createDataFrame(rows, "claim double, judgment double, want double")
    assert all(r.got == r.want for r in df.withColumn("got", rules.support_rate(F.col("claim"), F.col("judgment"))).collect())
