"""Upload jobs on the real upload table against a plain-Python reading of the same bodies."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest

from stageflow.plans import uploads

REQUIRED = ["Age (years)", "UPDRS III total (-)", "Duration of disease from first symptoms (years)", "18. Speech",
            "19. Facial Expression", "20. Tremor at Rest - head", "Levodopa equivalent (mg/day)"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} table folder")
    return path


@pytest.fixture(scope="module")
def bodies(folder):
    path = os.path.join(folder, "upload_files.parquet")
    rows = duckdb.connect().execute(f"SELECT upload_id, file_name, body FROM read_parquet('{path}')").fetchall()
    out = {}
    for uid, name, body in rows:
        recs = list(csv.reader(io.StringIO(body, newline="")))
        header = recs[1] if len(recs) > 1 else []
        data = recs[2:]
        kept = [r for r in data if len(r) == len(header)]
        out[uid] = (name, header, kept, len(data) - len(kept))
    return out


def _field(rec, names, name):
    if name not in names:
        return None
    v = rec[names.index(name)]
    return v if v != "" else None


def test_parse_uploads(spark, folder, bodies):
    want = []
    for uid, (name, header, kept, _) in bodies.items():
        names = [h.strip() for h in header]
        for i, r in enumerate(kept, 1):
            code = r[0].strip().upper() or None
            want.append((uid, name, i, code, _field(r, names, "Age (years)"),
                         _field(r, names, "UPDRS III total (-)"), _field(r, names, "Hoehn & Yahr scale (-)")))
    got = [tuple(r) for r in uploads.parse_uploads(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_header_audit_and_resolution(spark, folder, bodies, scratch):
    audit = {r.upload_id: r for r in uploads.upload_header_audit(spark, folder, quarantine_dir=scratch).collect()}
    headers = {}
    for r in uploads.resolve_upload_headers(spark, folder).collect():
        headers.setdefault(r.upload_id, []).append((r.position, r.raw_name, r.unique_name))
    for uid, (_, header, kept, malformed) in bodies.items():
        names = [h.strip() for h in header]
        seen, unique = {}, []
        for n in names:
            unique.append(n if n not in seen else f"{n}.{seen[n]}")
            seen[n] = seen.get(n, 0) + 1
        a = audit[uid]
        assert (a.n_columns, a.n_data, a.n_malformed) == (len(header), len(kept), malformed)
        assert a.n_repeated == sum(1 for n, u in zip(names, unique) if n != u)
        assert a.missing == [h for h in REQUIRED if h not in names]
        assert a.accepted == (not a.missing and len(kept) > 0)
        assert sorted(headers[uid]) == [(i + 1, h, u) for i, (h, u) in enumerate(zip(header, unique))]


def test_row_numbers_follow_upload_order(spark, folder, bodies):
    want, n = [], 0
    for uid in sorted(bodies):
        for i in range(1, len(bodies[uid][2]) + 1):
            n += 1
            want.append((uid, i, n))
    got = sorted(tuple(r) for r in uploads.number_upload_rows(spark, folder).collect())
    assert got == want
