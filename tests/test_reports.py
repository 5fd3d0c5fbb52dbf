"""Reports over the visit table against plain pandas versions built from a brute-force parse."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo, available_timezones

import brute_force as bf
import pandas as pd
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from visitflow.operators import reports, visitors
from visitflow.operators.sketches import approx_top_urls
from visitflow.plans import traffic
from visitflow.sources.broker import visit_messages
from visitflow.sources.tables import read_table


@pytest.fixture(scope="module")
def facts_pd(spark, sf) -> pd.DataFrame:
    """visit_facts computed message by message in Python."""
    msgs = visit_messages(read_table(spark, sf, "broker_messages")).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("v")
    )
    best: dict[str, tuple] = {}
    for r in msgs.collect():
        visit = bf.parse_visit(r.v)
        if visit is None or visit["visitId"] == "":
            continue
        order = (r.timestamp, r.partition, r.offset)
        if visit["visitId"] not in best or order > best[visit["visitId"]][0]:
            best[visit["visitId"]] = (order, visit)
    return pd.DataFrame([v for _, v in best.values()])


def test_visit_facts(spark, sf, facts_pd):
    got = traffic.visit_facts(spark, sf)
    cols = ["visitId", "idSite", "visitorId", "userId", "referrerType", "converted", "serverDate", "serverHour",
            "localHour", "countryCode", "nbUrl", "duration", "urls", "actionTypes"]
    assert_same_rows(got, facts_pd[cols].to_dict("records"), cols)


def test_daily_site_summary(spark, sf, facts_pd):
    rows = []
    for (site, day), g in facts_pd.groupby(["idSite", "serverDate"]):
        durations = g.duration[g.duration >= 0]
        rows.append({
            "idSite": site, "serverDate": day, "visits": len(g),
            "visitors": g.visitorId[g.visitorId != ""].nunique(), "actions": int(g.nbUrl.sum()),
            "avgDuration": float(durations.mean()) if len(durations) else None,
            "bounceRate": float((g.nbUrl == 1).mean()), "conversionRate": float((g.converted == 1).mean()),
        })
    assert_same_rows(traffic.daily_site_summary(spark, sf), rows)


def test_top_pages(spark, sf, facts_pd):
    views = Counter()
    for r in facts_pd.itertuples():
        for url, kind in zip(r.urls, r.actionTypes):
            if kind == "action" and url != "":
                views[(r.idSite, r.serverDate, url)] += 1
    groups = defaultdict(list)
    for (site, day, url), n in views.items():
        groups[(site, day)].append((-n, url.encode("utf-8"), url, n))
    rows = []
    for (site, day), items in groups.items():
        for rank, (_, _, url, n) in enumerate(sorted(items)[:10], start=1):
            rows.append({"idSite": site, "serverDate": day, "rank": rank, "url": url, "views": n})
    assert_same_rows(traffic.top_pages(spark, sf), rows)


def test_exit_pages_and_transitions(spark, sf, facts_pd):
    exits, views, moves = Counter(), Counter(), Counter()
    for r in facts_pd.itertuples():
        for u in r.urls:
            views[(r.idSite, u)] += 1
        if r.nbUrl >= 1:
            filled = [u for u in r.urls if u != ""]
            exits[(r.idSite, filled[-1] if filled else "")] += 1
        pages = [u for u in r.urls if u != ""]
        for a, b in zip(pages, pages[1:]):
            moves[(r.idSite, a, b)] += 1
    assert_same_rows(
        traffic.exit_pages(spark, sf),
        [{"idSite": s, "url": u, "exits": n, "exitRate": n / views[(s, u)]} for (s, u), n in exits.items()],
    )
    out = Counter()
    for (s, a, _), n in moves.items():
        out[(s, a)] += n
    assert_same_rows(
        traffic.page_transitions(spark, sf),
        [{"idSite": s, "from": a, "to": b, "moves": n, "share": n / out[(s, a)]} for (s, a, b), n in moves.items()],
    )


def test_returning_visitors_and_segments(spark, sf, facts_pd):
    known = facts_pd[(facts_pd.visitorId != "") & (facts_pd.serverDate != "")]
    first_site = known.groupby(["visitorId", "idSite"]).serverDate.min().to_dict()
    rows = defaultdict(lambda: [0, 0])
    for r in known.itertuples():
        rows[(r.idSite, r.serverDate)][r.serverDate > first_site[(r.visitorId, r.idSite)]] += 1
    assert_same_rows(
        traffic.returning_visitors(spark, sf),
        [{"idSite": s, "serverDate": d, "newVisits": n, "returningVisits": m} for (s, d), (n, m) in rows.items()],
    )
    first_any = known.groupby("visitorId").serverDate.min().to_dict()
    seg = Counter()
    conv = Counter()
    for r in facts_pd.itertuples():
        ret = "yes" if r.visitorId != "" and r.serverDate != "" and r.serverDate > first_any[r.visitorId] else "no"
        for mask in range(8):
            key = tuple(v if mask & (1 << i) else None for i, v in enumerate((r.device, r.referrerType, ret)))
            seg[key] += 1
            conv[key] += r.converted == 1
    expected = [
        {"device": k[0], "referrerType": k[1], "returning": k[2], "visits": n, "conversions": conv[k], "rate": conv[k] / n}
        for k, n in seg.items()
    ]
    assert_same_rows(traffic.conversion_by_segment(spark, sf), expected)


def test_visitor_reports(spark, sf, facts_pd):
    named = facts_pd[facts_pd.visitorId != ""]
    rows = []
    for vid, g in named.groupby("visitorId"):
        days = g.serverDate[g.serverDate != ""]
        rows.append({
            "visitorId": vid, "visits": len(g), "days": days.nunique(), "actions": int(g.nbUrl.sum()),
            "conversions": int((g.converted == 1).sum()),
            "firstDate": days.min() if len(days) else None, "lastDate": days.max() if len(days) else None,
            "sites": g.idSite[g.idSite != -1].nunique(),
        })
    assert_same_rows(traffic.visitor_summary(spark, sf), rows)
    ranked = sorted(rows, key=lambda r: (-r["visits"], r["visitorId"].encode()))[:20]
    heavy = traffic.heavy_visitors(spark, sf).orderBy("rank").collect()
    assert [r.visitorId for r in heavy] == [r["visitorId"] for r in ranked]


def test_estimates_within_bounds(spark, sf, facts_pd):
    named = facts_pd[facts_pd.visitorId != ""]
    exact = named.groupby(["idSite", "serverDate"]).visitorId.nunique().to_dict()
    for r in traffic.approx_distinct_visitors(spark, sf).collect():
        assert abs(r.visitors - exact[(r.idSite, r.serverDate)]) <= 0.05 * exact[(r.idSite, r.serverDate)]
    views = Counter(
        u for r in facts_pd.itertuples() for u, t in zip(r.urls, r.actionTypes) if t == "action" and u != ""
    )
    total = sum(views.values())
    got = {r.url: r.views for r in traffic.approx_top_urls(spark, sf).collect()}
    assert {u for u, n in views.items() if n >= 0.01 * total} <= set(got)
    assert all(views[u] >= 0.005 * total and abs(n - views[u]) <= 0.001 * total for u, n in got.items())
    for r in traffic.approx_duration_quantiles(spark, sf).collect():
        d = sorted(facts_pd.duration[(facts_pd.idSite == r.idSite) & (facts_pd.duration >= 0)])
        assert r.n == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in d)
            at_most = sum(x <= v for x in d)
            assert below <= (q + 0.01) * len(d) and at_most >= (q - 0.01) * len(d)


def test_heavy_urls_among_more_urls_than_are_tracked(spark):
    """Made-up views: one url has 10 %, one 6 %, one 2 %, and 41,000 urls have one view each."""
    url = F.expr("CASE WHEN id % 50 < 5 THEN 'a' WHEN id % 50 < 8 THEN 'b' WHEN id % 50 < 9 THEN 'c' ELSE concat('u', id) END")
    facts = spark.range(0, 50_000, 1, 7).select(
        F.col("id").cast("string").alias("visitId"),
        F.lit(1).alias("idSite"),
        F.lit("2026-03-02").alias("serverDate"),
        F.array(url).alias("urls"),
        F.array(F.lit("action")).alias("actionTypes"),
    )
    got = {r.url: r.views for r in approx_top_urls(facts, support=0.05, tracked=1000).collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 5000) <= 150 and abs(got["b"] - 3000) <= 150
    assert approx_top_urls(facts.limit(0)).count() == 0


def test_sample_is_reproducible_and_sized(spark, sf, facts_pd):
    first = {r.visitId for r in traffic.sample_visits(spark, sf).collect()}
    second = {r.visitId for r in traffic.sample_visits(spark, sf).collect()}
    assert first == second
    for site, n in facts_pd.groupby("idSite").size().items():
        kept = sum(1 for v in facts_pd.visitId[facts_pd.idSite == site] if v in first)
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_country_device_offsets_and_bands(spark, sf, facts_pd):
    f = facts_pd.assign(country=facts_pd.countryCode.str.strip())
    mix = f.groupby(["country", "device"]).size()
    per_country = f.groupby("country").size()
    assert_same_rows(
        traffic.country_device_mix(spark, sf),
        [{"country": c, "device": d, "visits": n, "share": n / per_country[c]} for (c, d), n in mix.items()],
    )
    valid = f[f.serverHour.between(0, 23) & f.localHour.between(0, 23) & (f.country != "")]
    rows = []
    for c, g in valid.groupby("country"):
        offsets = ((g.localHour - g.serverHour) % 24).value_counts()
        best = min(offsets.index, key=lambda o: (-offsets[o], o))
        rows.append({"country": c, "visits": len(g), "offset": int(best), "agreement": offsets[best] / len(g)})
    assert_same_rows(traffic.local_hour_offset(spark, sf), rows)

    def band(d):
        if d < 0:
            return "unknown"
        for label, lo, hi in (("0", 0, 0), ("1-10", 1, 10), ("11-30", 11, 30), ("31-60", 31, 60), ("61-180", 61, 180),
                              ("181-600", 181, 600), ("601-1800", 601, 1800)):
            if lo <= d <= hi:
                return label
        return "1801+"

    bands = Counter((r.device, band(r.duration)) for r in f.itertuples())
    assert_same_rows(traffic.duration_histogram(spark, sf), [{"device": d, "band": b, "visits": n} for (d, b), n in bands.items()])


def test_referrers_landings_actions_and_hours(spark, sf, facts_pd):
    rows = []
    for (site, ref), g in facts_pd.groupby(["idSite", "referrerType"]):
        rows.append({"idSite": site, "referrerType": ref, "visits": len(g), "bounceRate": float((g.nbUrl == 1).mean()),
                     "conversionRate": float((g.converted == 1).mean()), "avgActions": float(g.nbUrl.mean())})
    assert_same_rows(traffic.referrer_summary(spark, sf), rows)
    entered = facts_pd[facts_pd.nbUrl >= 1]
    land = Counter()
    bounce = Counter()
    for r in entered.itertuples():
        land[(r.idSite, r.urls[0])] += 1
        bounce[(r.idSite, r.urls[0])] += r.nbUrl == 1
    assert_same_rows(
        traffic.landing_pages(spark, sf),
        [{"idSite": s, "url": u, "entries": n, "bounces": bounce[(s, u)], "bounceRate": bounce[(s, u)] / n} for (s, u), n in land.items()],
    )
    acts, visits, totals = Counter(), defaultdict(set), Counter()
    for r in facts_pd.itertuples():
        for t in r.actionTypes:
            acts[(r.idSite, t)] += 1
            visits[(r.idSite, t)].add(r.visitId)
            totals[r.idSite] += 1
    assert_same_rows(
        traffic.action_type_mix(spark, sf),
        [{"idSite": s, "type": t, "actions": n, "visits": len(visits[(s, t)]), "share": n / totals[s]} for (s, t), n in acts.items()],
    )
    counts = facts_pd.visitorId.value_counts()
    hot = min(counts.index, key=lambda v: (-counts[v], v.encode()))
    hours = []
    for (d, h), g in facts_pd.groupby(["serverDate", "serverHour"]):
        hours.append({"serverDate": d, "serverHour": h, "visits": len(g), "actions": int(g.nbUrl.sum()),
                      "hotShare": float((g.visitorId == hot).mean())})
    assert_same_rows(traffic.hourly_traffic(spark, sf), hours)


def test_outlinks_parameters_and_site_report(spark, sf, facts_pd):
    clicks, seen = Counter(), defaultdict(set)
    for r in facts_pd.itertuples():
        for u, t in zip(r.urls, r.actionTypes):
            if t == "outlink":
                host = u.split("://", 1)[1].split("/", 1)[0].lower() if "://" in u else ""
                clicks[(r.idSite, host)] += 1
                seen[(r.idSite, host)].add(r.visitId)
    assert_same_rows(
        traffic.outlink_hosts(spark, sf),
        [{"idSite": s, "host": h, "clicks": n, "visits": len(seen[(s, h)])} for (s, h), n in clicks.items()],
    )
    sites = {r.site_id: r for r in spark.read.parquet(f"{sf}/sites.parquet").collect()}
    uses, users = Counter(), defaultdict(set)
    for r in facts_pd.itertuples():
        for u in r.fullUrls:
            if "?" not in u:
                continue
            query = u.split("?", 1)[1].split("#", 1)[0]
            for piece in query.split("&"):
                name = piece.split("=", 1)[0]
                if name:
                    uses[(r.idSite, name)] += 1
                    users[(r.idSite, name)].add(r.visitId)
    expected = [
        {"idSite": s, "name": n, "uses": c, "visits": len(users[(s, n)]),
         "excluded": s in sites and n in (sites[s].excluded_parameters or [])}
        for (s, n), c in uses.items()
    ]
    assert_same_rows(traffic.url_parameter_usage(spark, sf), expected)
    totals = facts_pd.groupby("idSite").agg(
        visits=("visitId", "size"),
        visitors=("visitorId", lambda v: v[v != ""].nunique()),
        conversions=("converted", lambda c: int((c == 1).sum())),
    )
    rows = []
    for site_id in set(sites) | set(totals.index):
        s = sites.get(site_id)
        t = totals.loc[site_id] if site_id in totals.index else None
        rows.append({
            "siteId": site_id, "name": s.name.strip() if s else None, "timezone": s.timezone if s else None,
            "currency": s.currency if s else None,
            "visits": int(t.visits) if t is not None else 0, "visitors": int(t.visitors) if t is not None else 0,
            "conversions": int(t.conversions) if t is not None else 0,
        })
    assert_same_rows(traffic.site_report(spark, sf), rows)


def test_index_jobs_against_python(spark, sf, facts_pd):
    from visitflow.plans import index as index_jobs

    docs = [r.asDict() for r in spark.read.parquet(f"{sf}/visit_index.parquet").collect() if r.visitId != ""]
    latest: dict[str, dict] = {}
    for d in docs:
        cur = latest.get(d["visitId"])
        newer = cur is None or d["indexed_at"] > cur["indexed_at"] or (
            d["indexed_at"] == cur["indexed_at"] and d["doc_id"].encode() < cur["doc_id"].encode()
        )
        if newer:
            latest[d["visitId"]] = d
    fresh = {r.visitId: r._asdict() for r in facts_pd.itertuples(index=False)}
    compared = ("serverDate", "serverHour", "localHour", "countryCode", "device", "duration", "nbUrl", "urls")
    states = []
    for vid in set(latest) | set(fresh):
        i, t = latest.get(vid), fresh.get(vid)
        if i is None:
            state = "missing"
        elif t is None:
            state = "extra"
        elif any((list(i[c]) if c == "urls" else i[c]) != (list(t[c]) if c == "urls" else t[c]) for c in compared):
            state = "changed"
        else:
            continue
        states.append({"visitId": vid, "state": state, "indexUrls": i["nbUrl"] if i else None, "topicUrls": t["nbUrl"] if t else None})
    assert_same_rows(index_jobs.visit_index_reconcile(spark, sf), states)
    merged = []
    for vid in set(latest) | set(fresh):
        row = fresh.get(vid) or latest[vid]
        merged.append({**{c: row[c] for c in ("visitId", *compared)}, "source": "new" if vid in fresh else "kept"})
    assert_same_rows(index_jobs.visit_index_upsert(spark, sf), merged, ["visitId", *compared, "source"])


def test_identity_components_against_union_find(spark, sf, facts_pd):
    from visitflow.plans import mining as mining_jobs

    parent: dict[tuple, tuple] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in facts_pd.itertuples():
        if r.visitorId != "":
            find(("v", r.visitorId))
            if r.userId != "":
                parent[find(("v", r.visitorId))] = find(("u", r.userId))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = []
    for members in groups.values():
        visitors = sorted((n[1] for n in members if n[0] == "v"), key=lambda v: v.encode())
        users = [n for n in members if n[0] == "u"]
        for v in visitors:
            expected.append({"visitorId": v, "personId": visitors[0], "visitors": len(visitors), "members": len(users)})
    assert_same_rows(mining_jobs.visitor_identity_components(spark, sf), expected)


def _day(text: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date() if len(text) == 10 else None
    except ValueError:
        return None


def test_visitor_retention(spark, sf, facts_pd):
    days = defaultdict(set)
    for r in facts_pd.itertuples():
        if r.visitorId != "" and _day(r.serverDate):
            days[(r.idSite, r.visitorId)].add(_day(r.serverDate))
    seen = Counter((site, min(found), (d - min(found)).days) for (site, _), found in days.items() for d in found)
    rows = [
        {"idSite": s, "cohort": c, "day": d, "visitors": n, "share": n / seen[(s, c, 0)]} for (s, c, d), n in seen.items()
    ]
    assert_same_rows(traffic.visitor_retention(spark, sf), rows)


def test_site_local_hours(spark, sf, facts_pd):
    zones = {r.site_id: r.timezone for r in read_table(spark, sf, "sites").collect()}
    visits, same, unreported = Counter(), Counter(), Counter()
    for r in facts_pd.itertuples():
        hour, zone = None, zones.get(r.idSite)
        if zone in available_timezones() and _day(r.serverDate) and 0 <= r.serverHour <= 23:
            utc = dt.datetime.combine(_day(r.serverDate), dt.time(r.serverHour), dt.timezone.utc)
            hour = utc.astimezone(ZoneInfo(zone)).hour
        key = (r.idSite, hour)
        visits[key] += 1
        same[key] += r.localHour == hour
        unreported[key] += not 0 <= r.localHour <= 23
    rows = [{"idSite": k[0], "hour": k[1], "visits": n, "same": same[k], "unreported": unreported[k]} for k, n in visits.items()]
    assert_same_rows(traffic.site_local_hours(spark, sf), rows)


def test_unknown_time_zone_gives_no_hour(spark):
    facts = spark.createDataFrame(
        [(1, "2026-03-02", 10, 10), (2, "2026-07-02", 23, 24), (3, "2026-02-30", 1, 1)],
        "idSite int, serverDate string, serverHour int, localHour int",
    )
    sites = spark.createDataFrame([(1, "Mars/Olympus"), (2, "Europe/Paris"), (3, "UTC")], "site_id int, timezone string")
    assert_same_rows(reports.site_local_hours(facts, sites), [(1, None, 1, 0, 0), (2, 1, 1, 0, 1), (3, None, 1, 0, 0)])


def test_conversion_attribution_against_a_scan_of_all_visits(spark):
    dice = random.Random(3)
    rows = [
        (f"v{n}", dice.choice([1, 2]), dice.choice(["a", "b", ""]), dice.choice(["", "direct", "search", "website"]),
         dice.choice([0, 1, -1]), dice.choice([None, *range(0, 20000, 1800)]))
        for n in range(300)
    ]
    credited, own = Counter(), Counter()
    for vid, site, visitor, referrer, converted, start in rows:
        if converted != 1:
            continue
        touches = [
            (r[5], r[0], r[3]) for r in rows
            if visitor != "" and None not in (start, r[5]) and (r[1], r[2]) == (site, visitor) and r[5] <= start and r[3] not in ("", "direct")
        ]
        credited[(site, max(touches)[2] if touches else referrer)] += 1
        own[(site, referrer)] += 1
    columns = "visitId string, idSite int, visitorId string, referrerType string, converted int, start long"
    got = visitors.conversion_attribution(spark.createDataFrame(rows, columns))
    assert_same_rows(got, [(*k, credited[k], own[k]) for k in credited.keys() | own.keys()])


def test_reports_read_a_stored_visit_table(spark, sf, scratch):
    traffic.visit_facts(spark, sf, target=scratch)
    got = traffic.daily_site_summary(spark, "no such folder", stored=scratch)
    plan = got._jdf.queryExecution().toString()
    assert "from_xml" not in plan and "actionTypes" not in plan.split("== Physical Plan ==")[1]
    assert_same_rows(got, [r.asDict() for r in traffic.daily_site_summary(spark, sf).collect()])
