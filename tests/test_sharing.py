"""The copy of the flat intervention table without personal data."""

import hashlib
import hmac
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tenantflat.plans.loads import INTERVENTION_OWN_COLUMNS, intervention_load
from tenantflat.plans.sharing import ROLES, SIGNATORY_IDS, coded_interventions, keyed_code, shareable_warehouse_copy
from tenantflat.sources.tables import ParquetSource

SECRET = "made up for this test"


def expected_code(*person):
    return hmac.new(SECRET.encode(), ":".join(map(str, person)).encode(), hashlib.sha256).hexdigest()


def test_codes_are_keyed_digests(spark):
    df = spark.createDataFrame([("staff:1:café",), ("",)], "person string")
    assert [r[0] for r in df.select(keyed_code(SECRET, F.col("person"))).collect()] == [
        expected_code("staff:1:café"), expected_code("")]


def test_copy_has_the_same_rows_and_the_right_people(spark, sf001, tmp_path):
    copy = shareable_warehouse_copy(spark, sf001, SECRET, str(tmp_path / "copy"))
    own = ["schema_name", "intervention_id", *[c for c in INTERVENTION_OWN_COLUMNS if c not in SIGNATORY_IDS]]
    assert copy.columns == [*own, *ROLES]
    text = [F.col(f"`{c}`").cast("string") for c in own]
    assert (Counter(map(tuple, copy.select(*text).collect()))
            == Counter(map(tuple, intervention_load(spark, sf001).select(*text).collect())))

    def table(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet").collect()

    users = {r.id: expected_code("user", r.id) for r in table("app_users")}
    staff = {(r.schema_name, r.id): expected_code("staff", r.id, r.schema_name) for r in table("partner_staff")}
    links = defaultdict(lambda: ([], []))
    for r in table("intervention_agency_focal_points"):
        links[r.schema_name, r.intervention_id][0].append(users.get(r.user_id))
    for r in table("intervention_partner_focal_points"):
        links[r.schema_name, r.intervention_id][1].append(staff.get((r.schema_name, r.partnerstaffmember_id)))
    want = Counter()
    for r in table("interventions"):
        agency, partner = links[r.schema_name, r.id]
        for a in agency or [None]:
            for p in partner or [None]:
                want[r.schema_name, r.id, users.get(r.agency_signatory_id),
                     staff.get((r.schema_name, r.partner_authorized_officer_signatory_id)), a, p] += 1
    assert Counter(map(tuple, copy.select("schema_name", "intervention_id", *ROLES).collect())) == want


def test_without_a_secret_codes_fit_no_other_copy(spark, sf001):
    first, second = ({r[0] for r in shareable_warehouse_copy(spark, sf001).select("agency_signatory").dropna().collect()}
                     for _ in range(2))
    assert first and len(first) == len(second) and not first & second


def test_codes_are_not_shuffled(spark, sf001):
    plan = coded_interventions(ParquetSource(spark, sf001), "s")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    assert "sha2" in plan and not any("sha2" in line for line in lines[joins[0]:])
