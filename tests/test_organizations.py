"""The organization register and vendor number suggestions against plain computations."""

import unicodedata
from collections import defaultdict

from tenantflat.plans.organizations import organization_register, vendor_number_suggestions
from tenantflat.sources.tables import PARTNERS, FrameSource


def rows_of(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_register_equals_a_plain_computation(spark, sf01, tmp_path):
    partners = sorted(rows_of(spark, sf01, "partner_orgs"), key=lambda r: (r.schema_name.encode(), r.id))
    parent = {(r.schema_name, r.id): (r.schema_name, r.id) for r in partners}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    first = {}
    for r in partners:
        email = (r.email or "").strip().lower()
        for key in (("number", r.vendor_number), ("email", email or None)):
            if key[1] is not None:
                a, b = sorted((root((r.schema_name, r.id)), root(first.setdefault(key, (r.schema_name, r.id)))),
                              key=lambda n: (n[0].encode(), n[1]))
                parent[b] = a
    active, agreements = defaultdict(int), defaultdict(list)
    for r in rows_of(spark, sf01, "interventions"):
        active[r.schema_name, r.agreement_id] += r.status == "active"
    for r in rows_of(spark, sf01, "partner_agreements"):
        agreements[r.schema_name, r.partner_id].append(active[r.schema_name, r.id])
    groups = defaultdict(list)
    for r in partners:
        groups[root((r.schema_name, r.id))].append(r)
    want = set()
    for (schema, number), rows in groups.items():
        own = [n for r in rows for n in agreements[r.schema_name, r.id]]
        totals = [r.total_ct_cy for r in rows if r.total_ct_cy is not None]
        want.add((f"{schema}/{number}", rows[0].name, len(rows), len({r.schema_name for r in rows}),
                  len({r.schema_name for r in rows if r.blocked}), len(own), sum(own), sum(totals) if totals else None))

    mapping = str(tmp_path / "mapping")
    found = organization_register(spark, sf01, mapping)
    assert dict(found.dtypes)["total_ct_cy"] == "decimal(22,2)"
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found.collect())
    assert spark.read.parquet(mapping).count() == len(partners)


def plain(name):
    letters = "".join(c for c in unicodedata.normalize("NFKD", name or "") if unicodedata.category(c)[0] != "M")
    return " ".join(letters.lower().split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggestions(partners):
    """The same by comparing all names."""
    known = defaultdict(set)
    for r in partners:
        if (r.vendor_number or "").strip() and plain(r.name):
            known[plain(r.name)].add(r.vendor_number)
    best = {}
    for key in {plain(r.name) for r in partners if not (r.vendor_number or "").strip()} - {""}:
        found = defaultdict(set)
        for other, numbers in known.items():
            n = max(len(key), len(other))
            if abs(len(key) - len(other)) * 10 <= n and (d := edits(key, other)) * 10 <= n:
                found[1 - d / n] |= numbers
        if found:
            best[key] = max(found), sorted(found[max(found)])
    return {(r.schema_name, r.id): (r.name, *best[plain(r.name)]) for r in partners
            if not (r.vendor_number or "").strip() and plain(r.name) in best}


def found_in(df):
    return {(r.schema_name, r.partner_id): (r.name, r.similarity, r.vendor_numbers) for r in df.collect()}


def test_suggestions_for_all_partners(spark, sf01):
    want = suggestions(rows_of(spark, sf01, "partner_orgs"))
    assert want and found_in(vendor_number_suggestions(spark, sf01)) == want


def test_edits_at_every_place_of_short_and_long_names(spark):
    # Made-up names: each known one, and variants with letters lost, added and changed at all places.
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    names = ["".join(alphabet[(i * i + 7 * i * n + n) % 26] for i in range(n)) for n in (1, 3, 8, 9, 10, 11, 18, 19, 20, 29, 31, 47, 90)]
    variants = [None, "", "  ", "\u0301", "  \u00c9COLE  du Lac "]
    for name in names:
        for at in range(len(name)):
            variants += [name[:at] + name[at + 1:], name[:at] + "#" + name[at:], name[:at] + "#" + name[at + 1:]]
            for count in (len(name) // 10, len(name) // 9):
                variants += [name[:at] + name[at + count:], name[:at] + "#" * count + name[at:]]
                spread = range(at % 9, len(name), 10)
                variants.append("".join("" if i in spread else c for i, c in enumerate(name)))
    rows = [("a", i, name, f"N{i}") for i, name in enumerate(names + [names[-1], "ecole du lac"])]
    rows += [("b", i, name, (None, "", " \u00a0")[i % 3]) for i, name in enumerate(variants)]
    partners = spark.createDataFrame(rows, "schema_name string, id long, name string, vendor_number string")
    want = suggestions(partners.collect())
    assert len(want) > 300 and found_in(vendor_number_suggestions(spark, FrameSource({PARTNERS: partners}))) == want


def broadcast_steps(plan):
    """The lines of a plan that lie below a broadcast."""
    depth, found = None, []
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at > depth:
            found.append(line)
        else:
            depth = at if "BroadcastExchange" in line else None
    return found


def test_places_of_names_are_not_broadcast(spark):
    # Made-up names that differ in their number only.
    rows = [("a", i, f"Relief Initiative of Northern Villages {i * 37:06d}", "N" if i % 2 else None) for i in range(600)]
    partners = spark.createDataFrame(rows, "schema_name string, id long, name string, vendor_number string")
    found = vendor_number_suggestions(spark, FrameSource({PARTNERS: partners}))
    assert found.count() == 300 and found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Generate inline" in plan
    assert not [line for line in broadcast_steps(plan) if "Generate inline" in line]
