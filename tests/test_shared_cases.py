"""Redaction, appeals and what goes with success, on texts and cases made up
for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from caselens.operators import outcomes, redaction

CORPUS = "source_file string, text string, case_type string, doc_type string, judgment_date date"


def _corpus(spark, texts, dates=None):
    return spark.createDataFrame([(f, t, None, "判决书", (dates or {}).get(f)) for f, t in texts.items()], CORPUS)


def test_party_names_are_replaced_longest_first(spark):
    texts = {
        "plain": "原告：王小\r\n被告: 王小明公司(杭州)，住所地\n王小明公司起诉王小，王小王小明。",
        "pattern": "上诉人：A.B*\n被上诉人：当事人1；\nA.B* AxBB 当事人1 \\",
        "short": "原告：王，男\n王某 原告：李四",
        "none": "没有当事人\r行", "null": None, "empty": "",
    }
    got = {r.source_file: (r.redacted_text, r.n_parties) for r in redaction.redact_party_names(_corpus(spark, texts)).collect()}
    assert got == {
        "plain": ("原告：当事人1\n被告: 当事人2(杭州)，住所地\n当事人2起诉当事人1，当事人1当事人1明。", 2),
        "pattern": ("上诉人：当事人1\n被上诉人：当事人2；\n当事人1 AxBB 当事人2 \\", 2),
        "short": ("原告：王，男\n王某 原告：李四", 0),
        "none": ("没有当事人\n行", 0), "null": (None, 0), "empty": ("", 0),
    }


def test_appeals_find_the_judgment_they_review(spark):
    first, second = "（2020）浙01民初1号", "(2021)浙01民终2号"
    texts = {
        "b": f"{first} 全部支持", "c": f"{first} 驳回诉讼请求",
        "appeal": f"{second}\n上诉人：张三\n不服（2021）浙01民终2号、(2020)浙01民初1号和（2019）浙01民初9号\n部分支持",
        "lost": "（2022）浙01民终3号 上诉人不服（1999）浙01民初7号", "own": f"上诉人 {first}", "no number": "上诉人", "null": None,
    }
    dates = {"b": dt.date(2020, 1, 31), "appeal": dt.date(2020, 1, 1)}
    got = [tuple(r) for r in outcomes.appeal_outcome_changes(_corpus(spark, texts, dates)).collect()]
    assert got == [("appeal", "b", second, first, "原告胜诉", "部分胜诉", True, -30)]


def _cases(spark, rows):
    return spark.createDataFrame(rows, "outcome string, plaintiff_counsel string, defendant_absent string, public_notice string, esign_validity string, claim_amount double")


def test_odds_ratios_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(4)
    rows = [(rng.choice(["原告胜诉", "部分胜诉", "败诉", "无法判断"]).item(), rng.choice(["律师", "无"]).item(), *(rng.choice(["是", "否"]).item() for _ in range(3)),
             rng.choice([None, 5.0, 100000.0])) for _ in range(300)]
    got = {r.factor: r for r in outcomes.outcome_drivers(_cases(spark, rows)).collect()}
    clear = [r for r in rows if r[0] != "无法判断"]
    x = np.array([[r[1] == "律师", *(v == "是" for v in r[2:5]), (r[5] or 0) >= 100000] for r in clear], float)
    y = np.array([r[0] != "败诉" for r in clear], float)
    factors = ["lawyer", "defendant_absent", "public_notice", "esign_validity", "large_claim"]
    assert [got[f].n for f in factors] == x.sum(axis=0).tolist()
    assert [got[f].success_rate for f in factors] == pytest.approx([y[c == 1].mean() for c in x.T])
    # At the minimum all slopes are zero; the intercept is what makes its own so.
    b = np.log([got[f].odds_ratio for f in factors])
    low, high = -20.0, 20.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b + (low + high) / 2)))
        low, high = ((low + high) / 2, high) if p.mean() < y.mean() else (low, (low + high) / 2)
    assert x.T @ (p - y) / len(y) + 0.01 * b == pytest.approx(np.zeros(5), abs=1e-9)


def test_odds_ratios_without_contrast_or_cases(spark):
    won = _cases(spark, [("原告胜诉", "律师", "否", "否", "否", None)])
    assert [(r.n, r.success_rate, r.odds_ratio) for r in outcomes.outcome_drivers(won).collect()] == [(1, 1.0, 1.0)] + [(0, None, 1.0)] * 4
    assert [(r.n, r.success_rate, r.odds_ratio) for r in outcomes.outcome_drivers(won.filter("false")).collect()] == [(0, None, None)] * 5
