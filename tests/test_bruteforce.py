"""Whole-table jobs compared with plain-Python versions over the smallest tables."""

import os
import re

import pyarrow.parquet as pq
import pytest

from chartlake.plans import catalog, releases, sync

SEMVER = re.compile(r"^v?(\d+)\.(\d+)\.(\d+)(?:-([0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*))?(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?$")


def key(v):
    m = SEMVER.match((v or "").strip())
    if not m:
        return None
    pre = m.group(4)
    ids = [] if pre is None else [(0, int(x), "") if x.isdigit() else (1, 0, x) for x in pre.split(".")]
    return (int(m.group(1)), int(m.group(2)), int(m.group(3)), 1 if pre is None else 0, ids)


def norm_status(s):
    s = (s or "").lower().replace("uninstall", "delet").replace("-", "_").upper()
    known = {"DEPLOYED", "DELETED", "SUPERSEDED", "FAILED", "DELETING", "PENDING_INSTALL", "PENDING_UPGRADE", "PENDING_ROLLBACK"}
    return s if s in known else "UNKNOWN"


def read(base, name):
    return pq.read_table(os.path.join(base, name + ".parquet")).to_pylist()


def expected_update_report(base):
    revs = {}
    for r in read(base, "release_revisions"):
        if norm_status(r["status"]) not in ("DEPLOYED", "FAILED"):
            continue
        k = (r["cluster"], r["namespace"], r["release_name"])
        if k not in revs or r["revision"] > revs[k]["revision"]:
            revs[k] = r
    charts = read(base, "catalog_charts")
    out = {}
    for k, r in revs.items():
        cands = [c for c in charts if c["name"] == r["chart_name"] and any(
            v["version"] == r["chart_version"] and v["app_version"] == r["app_version"] for v in c["versions"])]
        groups = {}
        for c in cands:
            d = (c["versions"][0]["digest"] or "") if c["versions"] else ""
            best = groups.get(d)
            if best is None or (c["name"], c["repo_namespace"], c["repo_name"]) < (best["name"], best["repo_namespace"], best["repo_name"]):
                groups[d] = c
        cands = list(groups.values())
        if not cands:
            out[k] = ("", "", True, None, None)
            continue
        valid = [c for c in cands if key(c["versions"][0]["version"]) is not None]
        pool = valid or cands
        pick = min(pool, key=lambda c: (key(c["versions"][0]["version"]) or (0,), c["repo_namespace"], c["repo_name"]))
        latest = pick["versions"][0]
        ck, lk = key(r["chart_version"]), key(latest["version"])
        if ck is None or lk is None:
            out[k] = (latest["version"], pick["repo_name"], False, None, "invalid version")
            continue
        up = ck >= lk
        kind = None if up else ("chart" if latest["app_version"] == r["app_version"] else "app")
        out[k] = (latest["version"], pick["repo_name"], up, kind, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_report_matches_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {
        (r.cluster, r.namespace, r.release_name): (r.latest_version, r.repo_name, r.up_to_date, r.update_kind, r.error)
        for r in releases.update_report(spark, base).collect()
    }
    assert got == expected_update_report(base)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dedupe_matches_plain_python(spark, data_root, folder):
    tiny = os.path.join(data_root, folder)
    groups = {}
    for c in read(tiny, "catalog_charts"):
        d = (c["versions"][0]["digest"] or "") if c["versions"] else ""
        groups.setdefault(d, []).append(c)
    expected = sorted((d, min(cs, key=lambda c: (c["name"], c["repo_namespace"], c["repo_name"]))["chart_id"], len(cs)) for d, cs in groups.items())
    got = sorted(tuple(r) for r in catalog.dedupe_by_digest(spark, tiny).collect())
    assert got == expected


def expected_forbidden(required, requests, api, grants):
    verbs = {"install": ["create"], "upgrade": ["create", "update", "delete"], "rollback": ["create", "update", "delete"], "delete": ["delete"]}
    served = {(a["cluster"], a["api_version"]) for a in api}
    kinds = {(a["cluster"], a["api_version"], a["kind"]): a for a in api}
    req = {r["request_id"]: r for r in requests}
    out = set()
    for need in required:
        r = req[need["request_id"]]
        vs = verbs.get((r["action"] or "").strip().lower(), [])
        if not vs or (r["cluster"], need["api_version"]) not in served:
            continue
        a = kinds.get((r["cluster"], need["api_version"], need["kind"]))
        if a is None:
            out.add((need["request_id"], need["namespace"], need["api_version"], None, None, "unknown kind"))
            continue
        group = "" if "/" not in need["api_version"] else need["api_version"].split("/")[0]
        ns = need["namespace"] if a["namespaced"] else ""
        for v in vs:
            ok = any(
                g["cluster"] == r["cluster"] and g["principal"] == r["principal"] and g["verb"] in (v, "*")
                and g["api_group"] in (group, need["api_version"], "*") and g["resource"] in (a["resource"], "*")
                and (g["namespace"] in ("", "*") if not a["namespaced"] else g["namespace"] in (ns, "*", ""))
                for g in grants
            )
            if not ok:
                out.add((need["request_id"], ns, need["api_version"], a["resource"], v, None))
    return sorted(out, key=repr)


def expected_resolve(base):
    import urllib.parse

    import yaml

    fetches = {}
    for f in read(base, "index_fetches"):
        k = (f["repo_namespace"], f["repo_name"])
        if k not in fetches or (f["fetched_at"], f["fetch_id"]) > (fetches[k]["fetched_at"], fetches[k]["fetch_id"]):
            fetches[k] = f
    entries = {}
    for k, f in fetches.items():
        if f["content"] is None:
            continue
        try:
            doc = yaml.load(f["content"].decode(), Loader=yaml.BaseLoader)
        except yaml.YAMLError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("entries", {}), dict):
            continue
        for name, vs in (doc.get("entries") or {}).items():
            if isinstance(vs, list):
                entries[k + (name,)] = [(i, v.get("version"), v.get("urls") or [], f["url"]) for i, v in enumerate(vs)]
    out = {}
    for r in read(base, "change_requests"):
        if r["chart_name"] is None:
            continue
        want = (r["chart_version"] or "").strip()
        cands = entries.get((r["repo_namespace"], r["repo_name"], r["chart_name"]), [])
        if want == "":
            ok = [c for c in cands if key(c[1]) is not None and key(c[1])[3] == 1]
        elif m := re.match(r"^\^v?(\d+)\.(\d+)\.(\d+)$", want):
            a, b, c_ = map(int, m.groups())
            lo, hi = (a, b, c_, 1, []), ((0, b + 1, 0, 1, []) if a == 0 else (a + 1, 0, 0, 1, []))
            ok = [c for c in cands if key(c[1]) is not None and lo <= key(c[1]) < hi]
        elif m := re.match(r"^~v?(\d+)\.(\d+)(?:\.(\d+))?$", want):
            a, b, c_ = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
            ok = [c for c in cands if key(c[1]) is not None and (a, b, c_, 1, []) <= key(c[1]) < (a, b + 1, 0, 1, [])]
        else:
            exact = [c for c in cands if c[1] == want]
            ok = exact or [c for c in cands if key(want) is not None and key(c[1]) == key(want)]
        if not ok:
            out[r["request_id"]] = ("not_found", None, None)
            continue
        best = max(ok, key=lambda c: (c[1] == want, key(c[1]) is not None, key(c[1]) or (0,), -c[0]))
        urls = best[2]
        if not urls:
            out[r["request_id"]] = ("no_urls", best[1], None)
        else:
            out[r["request_id"]] = ("ok", best[1], urllib.parse.urljoin(best[3], urls[0]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_resolve_packages_match_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r.request_id: (r.status, r.version, r.url) for r in catalog.resolve_packages(spark, base).collect()}
    assert got == expected_resolve(base)


def current_entries(spark, base):
    from chartlake.sources.indexes import current_entries
    from chartlake.sources.tables import load

    return [r.asDict() for r in current_entries(load(spark, base, "index_fetches")).collect()]


def loose(v):
    m = re.match(r"^v?(\d+)(?:\.(\d+))?(?:\.(\d+))?((?:-|\+).*)?$", (v or "").strip())
    return m and key(f"{m[1]}.{m[2] or 0}.{m[3] or 0}{m[4] or ''}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deprecated_installs_match_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    offered, charts = {}, {}
    for e in current_entries(spark, base):
        chart = (e["repo_namespace"], e["repo_name"], e["name"])
        charts.setdefault(chart, []).append(e)
        offered.setdefault((e["name"], e["version"], e["app_version"]), set()).add(chart)
    newest = {c: max(es, key=lambda e: (loose(e["version"]) is not None, loose(e["version"]) or (0,), -e["pos"])) for c, es in charts.items()}
    got = releases.deprecated_installs(spark, base).collect()
    listed = {tuple(r[:3]): r.app_version for r in releases.list_releases(spark, base).select("cluster", "namespace", "release_name", "app_version").collect()}
    assert len(got) == len(listed)
    for r in got:
        repos = offered.get((r.chart_name, r.chart_version, listed[tuple(r[:3])]), set())
        given_up = sum(bool(newest[c]["deprecated"]) for c in repos)
        assert (r.publishers, r.deprecated_in, r.deprecated) == (len(repos), given_up, 0 < len(repos) == given_up)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_asset_failures_match_plain_python(spark, data_root, folder):
    from chartlake.sources.archives import package_files

    base = os.path.join(data_root, folder)
    last = {}
    for f in sorted(read(base, "asset_fetches"), key=lambda f: (f["fetched_at"], f["fetch_id"])):
        owner = (f["repo_namespace"], f["repo_name"]) if f["asset"] == "icon" else ()
        last[f["asset"], *owner, f["url"]] = f

    def reason(f):
        if f is None or f["http_status"] != 200:
            return f and "http_error"
        content = f["content"]
        if f["asset"] == "icon":
            good = "image/svg" in (f["content_type"] or "") or content.startswith((b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff", b"GIF87", b"GIF89"))
        else:
            good = package_files(content)["error"] is None
        return None if good else "bad_content"

    expected = []
    for c in read(base, "catalog_charts"):
        repo = (c["repo_namespace"], c["repo_name"])
        if c["icon"] and (why := reason(last.get(("icon", *repo, c["icon"])))):
            expected.append((*repo, c["chart_id"], "icon", None, None, c["icon"], last["icon", *repo, c["icon"]]["http_status"], why))
        for pos, v in enumerate(c["versions"]):
            url = v["urls"][0] if v["urls"] else None
            if url is not None and not re.match("[A-Za-z][A-Za-z0-9+.-]*:", url):
                url = (c["repo_url"] or "").rstrip("/") + "/" + url
            if why := reason(last.get(("archive", url))):
                expected.append((*repo, c["chart_id"], "archive", pos, v["version"], url, last["archive", url]["http_status"], why))
    got = [tuple(r) for r in sync.asset_failures(spark, base).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)
