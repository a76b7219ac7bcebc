"""Connected components against a union-find over the same links."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tenantflat.operators.graph import connected_components, star_edges
from tenantflat.plans import clusters
from compare import duckdb_rows


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame(chain + star + [(5000, 5000)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(201))
    assert all(got[1000 + i] == 1000 for i in range(50))


def test_a_giant_group_is_split_over_tasks(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        members = spark.range(200_000, numPartitions=8).select(
            F.when(F.col("id") < 150_000, -1).otherwise(F.col("id") % 1000).alias("team"), F.col("id").alias("node"))
        edges = star_edges(members, ["team"], "node")
        assert len(edges.collect()) == 200_000 - 1001
        assert "skew=true" in edges._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_partner_clusters_match_union_find(spark, sf01):
    _, rows = duckdb_rows("SELECT schema_name, id, vendor_number, email FROM partner_orgs", sf01)
    uf = UnionFind()
    by_key = defaultdict(list)
    for schema, pid, vendor, email in rows:
        node = (schema, pid)
        uf.find(node)
        if vendor is not None:
            by_key["v:" + vendor].append(node)
        if email is not None:
            key = email.strip().lower()
            if key:
                by_key["e:" + key].append(node)
    for members in by_key.values():
        for m in members[1:]:
            uf.union(members[0], m)
    roots = {node: uf.find(node) for node in uf.parent}
    sizes = Counter(roots.values())
    got = {(r.schema_name, r.partner_id): (r.cluster_id, r.cluster_size)
           for r in clusters.cross_tenant_partner_clusters(spark, sf01).collect()}
    want = {n: (f"{r[0]}/{r[1]}", sizes[r]) for n, r in roots.items()}
    assert got == want


def test_collaboration_components_match_union_find(spark, sf01):
    _, rows = duckdb_rows(
        "SELECT schema_name, intervention_id, user_id FROM intervention_agency_focal_points", sf01)
    uf = UnionFind()
    first = {}
    for schema, doc, user in rows:
        uf.find(user)
        key = (schema, doc)
        if key in first:
            uf.union(first[key], user)
        else:
            first[key] = user
    roots = {u: uf.find(u) for u in uf.parent}
    sizes = Counter(roots.values())
    got = {r.user_id: (r.component_id, r.component_size)
           for r in clusters.focal_point_collaboration_components(spark, sf01).collect()}
    assert got == {u: (r, sizes[r]) for u, r in roots.items()}
