"""Near-duplicate pairs and clusters against brute force on made-up texts,
and connected components against a union-find."""

from __future__ import annotations

import itertools
import random

from caselens.operators import graph, similarity


def _texts():
    # Made-up judgment-like texts: a base text, exact copies, near copies,
    # a chain of small edits, short and empty texts.
    rng = random.Random(7)
    alphabet = "原告被告本院认为诉讼请求判决如下支持驳回借款利息合同纠纷元一二三四五六七八九十"
    base = "".join(rng.choice(alphabet) for _ in range(400))
    other = "".join(rng.choice(alphabet) for _ in range(300))
    rows = [("a", base), ("b", base), ("c", base + "甲"), ("d", other), ("e", other[:290] + "乙乙"),
            ("f", "短"), ("g", None), ("h", base[:200] + "丙" + base[201:]), ("i", "".join(rng.choice(alphabet) for _ in range(350)))]
    rows += [("k", base[:100] + "\r\n" + base[100:]), ("l", base[:100] + "\n" + base[100:]),
             ("m", other[:150] + "\n\n" + other[150:])]
    # Characters outside the basic plane count as one.
    rows += [("r1", "𠮷" + other[:60]), ("r2", "𠮷" + other[:60] + "甲𠮷")]
    chain = base
    for k in range(4):
        pos = 50 + 80 * k
        chain = chain[:pos] + "丁" + chain[pos + 1:]
        rows.append((f"z{k}", chain))
    return rows


def _jaccard_pairs(rows, t=0.9):
    sets = {}
    for f, x in rows:
        x = (x or "").replace("\r\n", "\n").replace("\r", "\n")
        if len(x) >= 5:
            sets[f] = {x[i:i + 5] for i in range(len(x) - 4)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= t:
            out[(a, b)] = j
    return out


def test_pairs_and_clusters(spark):
    rows = _texts()
    df = spark.createDataFrame(rows, "source_file string, text string")
    want = _jaccard_pairs(rows)
    got = {(r.file_a, r.file_b): r.similarity for r in similarity.near_duplicate_pairs(df).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in want:
        parent[find(a)] = find(b)
    comps = {}
    for f in {x for p in want for x in p}:
        comps.setdefault(find(f), []).append(f)
    expect = {f: (min(m), len(m)) for m in comps.values() if len(m) > 1 for f in m}
    got_c = {r.source_file: (r.cluster_id, r.cluster_size) for r in similarity.near_duplicate_clusters(df).collect()}
    assert got_c == expect


def test_connected_components_on_a_chain(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y"), ("y", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r.node: r.component for r in graph.connected_components(df, nodes).collect()}
    assert got["n040"] == "n000" and got["z"] == "x" and got["lonely"] == "lonely"
    assert len(got) == 41 + 3 + 1


def test_connected_components_of_long_chains_and_random_graphs(spark):
    import random

    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1499)] + [(1499, 1)]
    edges = chain + [(rng.randrange(2000, 2900), rng.randrange(2000, 2900)) for _ in range(420)]
    parent = {x: x for e in edges for x in e if e[0] != e[1]}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.node: r.component for r in graph.connected_components(df).collect()} == {x: top(x) for x in parent}


def test_docket_families(spark):
    # Made-up texts citing docket numbers.
    rows = [("t1", "（2020）浙01民初1号 上诉 （2021）浙民终2号"), ("t2", "（2021）浙民终2号 再审 （2022）浙民再3号"),
            ("t3", "（2019）京01民初9号"), ("t4", None)]
    df = spark.createDataFrame(rows, "source_file string, text string")
    got = {r.case_no: (r.family_id, r.family_size, r.n_texts) for r in graph.docket_families(df).collect()}
    fam = ("（2020）浙01民初1号", 3, 2)
    assert got == {"（2020）浙01民初1号": fam, "（2021）浙民终2号": fam, "（2022）浙民再3号": fam}


def test_texts_of_common_phrases_are_no_candidates(spark):
    # Made-up judgments: the same phrases in each, with other amounts and days.
    rng = random.Random(5)
    paid = lambda: f"{rng.randrange(2014, 2024)}年{rng.randrange(1, 13)}月{rng.randrange(1, 29)}日转账{rng.randrange(50, 400)}00元。"
    rows = [(f"{i}", "本院认为，当事人对自己提出的主张，有责任提供证据。" + "".join(paid() for _ in range(20))) for i in range(400)]
    reps, _ = similarity._representatives(spark.createDataFrame(rows, "source_file string, text string"))
    assert similarity._candidate_pairs(reps, 0.9).count() < 400
