"""One profile per person, and everything held about a customer, against plain versions."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import unicodedata
from collections import Counter, defaultdict

import pytest

from crmflow import jobs
from crmflow.functions import email_norm
from crmflow.plans import disclosure, people
from crmflow.plans.profiles import ProfileBuild, status_columns
from tests.conftest import data_dir


def both_tables(spark, folder) -> ProfileBuild:
    t = jobs.tables(spark, data_dir(folder))
    customers = people.all_customers(t.customers, t.counter_customers)
    return ProfileBuild(customers, t.orders, t.details, t.bridge, t.categories, t.promoters)


def tags(values: set) -> str:
    text = ",".join([*sorted(v for v in values if v is not None), *([""] if None in values else [])])
    return f",{text}," if text else ""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_people_by_merging_profiles_one_by_one(spark, folder):
    b = both_tables(spark, folder)
    newest: dict = defaultdict(int)
    for r in b.customers.select("id", "guest_id", "seq.seq").collect():
        key = f"uid{r.id}" if r.id else f"gid{r.guest_id}"
        newest[key] = max(newest[key], r.seq)
    profiles = {r.profile_key: r for r in b.profiles.withColumn("norm", email_norm("email")).collect()}
    purchase = {r.profile_key: r for r in b.purchase.collect()}
    status = {r.profile_key: r for r in b.status.collect()}
    groups: dict = defaultdict(list)
    for key, r in profiles.items():
        name = " ".join(unicodedata.normalize("NFC", r.name).lower().split())
        groups[(r.norm, name) if r.norm and name else key].append(key)
    want = {}
    for keys in groups.values():
        keys.sort(key=lambda k: (k.startswith("gid"), -newest[k], k))
        ranked = [profiles[k] for k in keys]
        bought, states = ([side[k] for k in keys if k in side] for side in (purchase, status))
        first = lambda c: next((r[c] for r in ranked if r[c]), ranked[0][c])
        spent = [s.total_payment for s in states]
        want[keys[0]] = {
            "profile_key": keys[0], "merged_keys": sorted(keys[1:]), "created_at": None,
            **{c: ranked[0][c] for c in ("user_id", "guest_id", "updated_at")}, **{c: first(c) for c in ("name", "phone", "email")},
            **{c: any(r[c] for r in ranked) for c in ("is_from_guest", "is_oauth_wechat", "is_oauth_qq")},
            **{c: sum(s[c] for s in states) for c in status_columns(b.options)},
            "num_orders": sum(p.num_orders for p in bought), "total_payment": None if None in spent else sum(spent),
            "project_slug_string": tags({s for p in bought for s in p.project_slugs}),
            "category_slug_string": tags({s for p in bought for s in p.category_slugs}),
            "promoter_username_string": tags({s for p in states for s in p.promoters}),
        }
    found = jobs.unified_customer_profiles(spark, data_dir(folder)).collect()
    assert len(found) == len(want) < len(profiles)
    assert {r.profile_key: r.asDict() for r in found} == want


def test_confirmed_pairs_chain_and_others_stay(spark):
    plain = {r.profile_key: r.asDict() for r in both_tables(spark, "sf0.001").finished.collect()}
    a, b, c = sorted(k for k in plain if k.startswith("uid"))[:3]
    merges = spark.createDataFrame([(b, a), (c, b), (a, "uid-nobody")], "u string, v string")
    found = {r.profile_key: r.asDict() for r in jobs.unified_customer_profiles(spark, data_dir("sf0.001"), merges).collect()}
    merged = [r for r in found.values() if r["merged_keys"]]
    assert len(merged) == 1 and sorted([merged[0]["profile_key"], *merged[0]["merged_keys"]]) == [a, b, c]
    assert merged[0]["num_orders"] == sum(plain[k]["num_orders"] for k in (a, b, c))
    others = {k: {**r, "merged_keys": []} for k, r in plain.items() if k not in (a, b, c)}
    assert {k: r for k, r in found.items() if k not in (a, b, c)} == others


def as_record(row, leave_out=()) -> str:
    value = lambda v: float(v) if isinstance(v, decimal.Decimal) else v.isoformat(timespec="microseconds") if isinstance(v, dt.datetime) else v
    return json.dumps({k: value(v) for k, v in row.asDict().items() if k not in leave_out}, sort_keys=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_data_export_holds_every_row_of_those_who_asked(spark, folder, tmp_path):
    read = lambda name: spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").collect()
    customers = read("shop_customer")
    ids = {r.id for r in customers if r.id and r.id % 7 == 0}
    holder: dict = {}
    for r in sorted(customers, key=lambda r: r.seq):
        if r.id and r.guest_id:
            holder[r.guest_id] = r.id
    owner = lambda i, guest: i if i else holder.get(guest)
    by_key = {**{f"gid{g}": i for g, i in holder.items()}, **{f"uid{i}": i for i in ids}}
    want = [(owner(r.id, r.guest_id), "shop_customer", as_record(r, ["password"])) for r in customers]
    orders = read("shop_order")
    placed = {r.id: owner(r.customer_id, r.guest_id) for r in orders}
    want += [(placed[r.id], "shop_order", as_record(r)) for r in orders]
    want += [(placed.get(r.id), "order_detail", as_record(r)) for r in read("order_detail")]
    want += [(by_key.get(r.profile_key), name, as_record(r)) for name in ("sync_outbox", "sync_receipt") for r in read(name)]
    want = Counter(row for row in want if row[0] in ids)
    # One who asked may be unknown, and one may ask twice.
    asked = spark.createDataFrame([(i,) for i in [*ids, min(ids), 7_000_000_007, 0]], "id long")
    again = lambda text: json.dumps(json.loads(text), sort_keys=True)
    found = jobs.customer_data_export(spark, data_dir(folder), asked, str(tmp_path / "out")).collect()
    assert Counter((r.customer_id, r.source, again(r.record)) for r in found) == want
    files = [f for f in (tmp_path / "out").glob("customer_id=*/*.txt")]
    assert len(files) == len({i for i, _, _ in want})
    lines = Counter()
    for f in files:
        for line in f.read_text().splitlines():
            doc = json.loads(line)
            lines[int(f.parent.name.split("=")[1]), doc["source"], json.dumps(doc["record"], sort_keys=True)] += 1
    assert lines == want


def test_a_customers_folder_holds_one_whole_file_and_nothing_else(spark, tmp_path):
    # made-up records; with small batches, a customer's lines reach the writer in several parts
    rows = [(i, "shop_order", json.dumps({"id": n, "status": "售出"}, ensure_ascii=False)) for i in (7, -14, 21) for n in range(i % 10 * 5)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        disclosure.write_documents(spark.createDataFrame(rows, "customer_id long, source string, record string"), f"file:{tmp_path}/out")
    finally:
        spark.conf.set(size, before)
    found = Counter()
    for folder in (tmp_path / "out").glob("customer_id=*"):
        (file,) = folder.iterdir()
        for line in file.read_text(encoding="utf-8").splitlines():
            found[int(folder.name.split("=")[1]), json.dumps(json.loads(line)["record"], ensure_ascii=False)] += 1
    assert found == Counter((i, record) for i, _, record in rows)
