"""Clusters and discovered rules agree with brute-force computations."""

from itertools import combinations

from nogood.operators import clusters, discovery


def test_clusters_match_union_find(spark, odd):
    employees = spark.read.parquet(f"{odd}/employees.parquet")
    rows = {r.rid: r for r in employees.collect()}
    parent = {rid: rid for rid in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in combinations(rows, 2):
        ra, rb = rows[a], rows[b]
        linked = (ra.ID is not None and ra.ID == rb.ID) or (
            ra.Department is not None and ra.Name == rb.Name and ra.Department == rb.Department)
        if linked:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    comps = {}
    for rid in rows:
        comps.setdefault(find(rid), []).append(rid)
    want = {rid: min(m) for m in comps.values() if len(m) >= 2 for rid in m}
    got = {r.rid: r.cluster_id for r in clusters.clusters(employees, "rid", [["ID"], ["Name", "Department"]]).collect()}
    assert got == want


def test_chain_longer_than_one_round(spark):
    # Made-up rows forming one long chain: 1-2 share an ID, 2-3 a name, 3-4 an ID, ...
    rows = []
    for i in range(1, 21):
        rows.append((i, 100 + (i // 2), f"n{(i + 1) // 2}", "d"))
    df = spark.createDataFrame(rows, "rid long, ID long, Name string, Department string")
    got = {r.rid: r.cluster_id for r in clusters.clusters(df, "rid", [["ID"], ["Name", "Department"]]).collect()}
    assert set(got) == set(range(1, 21)) and set(got.values()) == {1}


def _holds(rows, preds):
    for x, y in combinations(rows, 2):
        for a, b in ((x, y), (y, x)):
            if a["rid"] == b["rid"]:
                continue
            ok = True
            for col, op in preds:
                u, v = a[col], b[col]
                if u is None or v is None:
                    ok = False
                    break
                if not {"==": u == v, "<>": u != v, "<": u < v, ">": u > v}[op]:
                    ok = False
                    break
            if ok:
                return False
    return True


def test_discovered_rules_hold_and_are_minimal(spark):
    # Made-up table: A is a key, B determines C, and D rises with E within B.
    data = [(i, i, i % 3, (i % 3) * 10, i // 3, i // 3 * 2) for i in range(12)]
    data += [(12, 12, 0, 0, None, 5)]
    df = spark.createDataFrame(data, "rid long, A long, B long, C long, D long, E long")
    rows = [r.asDict() for r in df.collect()]
    found = discovery.discover(df, "t", "rid").collect()
    texts = {r.rule_text for r in found}
    assert "¬(t0.t.A==t1.t.A)" in texts
    assert "¬(t0.t.B==t1.t.B^t0.t.C<>t1.t.C)" in texts
    for r in found:
        preds = []
        for p in r.rule_text[2:-1].split("^"):
            for op in ("==", "<>", "<", ">"):
                if op in p:
                    left, _ = p.split(op)
                    preds.append((left.split(".")[-1], op))
                    break
        assert _holds(rows, preds), r.rule_text
        for k in range(1, len(preds)):
            for sub in combinations(preds, k):
                if any(op == "==" for _, op in sub):
                    assert not _holds(rows, list(sub)) or len(sub) == len(preds), r.rule_text
