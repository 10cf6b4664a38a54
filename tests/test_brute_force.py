"""CSV and record parsing checked against plain-Python versions of the same rules."""

import json
import math
import os
import re

import pytest

from apiary.config import NULL_TOKENS, READING_COLUMNS
from apiary.sources import csv_lines as csv
from apiary.sources.records import parse_records

TYPES = {"sensor_id": "int", "temperature_sensor": "float", "ihs_to_gw_transmission_strength": "float", "temperature_gateway": "float"}
INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC_RE = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def split_cells(text):
    """Character-by-character CSV tokenizer; None for malformed quoting."""
    cells, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            cells.append("".join(buf))
            if j < n and text[j] != ",":
                return None
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            cell = text[i:j]
            if '"' in cell:
                return None
            cells.append(cell)
            i = j
        if i >= n:
            return cells
        i += 1  # skip the comma
        if i == n:
            cells.append("")
            return cells


def brute_csv(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = {}
    for name, lines in files.items():
        lines.sort()
        strip = lambda s: s[:-1] if s.endswith("\r") else s
        header_text = strip(lines[0][1]) if lines[0][0] == 1 else None
        header = split_cells(header_text) if header_text is not None else None
        for no, raw in lines:
            text = strip(raw)
            if text == "" or text == header_text:
                continue
            cells = split_cells(text)
            if header is None or cells is None or len(cells) != len(header):
                continue
            cells = [None if c in NULL_TOKENS else c for c in cells]
            rec, ok = {}, True
            for col in READING_COLUMNS:
                v = cells[header.index(col)] if col in header else None
                kind = TYPES.get(col)
                if v is not None and kind == "int":
                    if not INT_RE.match(v) or not (-(2**63) <= int(v) < 2**63):
                        ok = False
                    else:
                        v = int(v)
                elif v is not None and kind == "float":
                    if not DEC_RE.match(v):
                        ok = False
                    else:
                        v = float(v)
                rec[col] = v
            if ok:
                out[(name, no)] = rec
    return out


def test_csv_matches_brute_force(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "reading_lines.parquet"))
    want = brute_csv(lines.collect())
    acc, _ = csv.split_parsed(csv.parse_lines(lines))
    got = {(r["file_name"], r["line_no"]): {c: r[c] for c in READING_COLUMNS} for r in acc.collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        for c, v in rec.items():
            g = got[k][c]
            assert g == v or (isinstance(v, float) and math.isclose(g, v, rel_tol=1e-12)), (k, c, g, v)


NUMERIC = ("temperature_sensor", "ihs_to_gw_transmission_strength", "temperature_gateway")
TEXT = ("firmware_version_sensor", "gateway_id", "timestamp_gateway", "firmware_version_gateway", "experiment_point_id")


def brute_record(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    sid = obj.get("sensor_id")
    if isinstance(sid, bool) or sid is None:
        return None
    if isinstance(sid, int):
        pass
    elif isinstance(sid, float) and sid.is_integer():
        sid = int(sid)
    elif isinstance(sid, str) and re.fullmatch(r"[+-]?[0-9]+", sid):
        sid = int(sid)
    else:
        return None
    if not (-(2**63) <= sid < 2**63):
        return None
    ts = obj.get("timestamp")
    if not isinstance(ts, str):
        return None
    rec = {"sensor_id": sid, "timestamp": ts}
    for f in NUMERIC:
        v = obj.get(f)
        if v is None:
            rec[f] = None
        elif isinstance(v, bool):
            return None
        elif isinstance(v, (int, float)):
            rec[f] = float(v)
        elif isinstance(v, str) and DEC_RE.match(v):
            rec[f] = float(v)
        else:
            return None
    for f in TEXT:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return None
        rec[f] = v
    return rec


def test_records_match_brute_force(spark, data_root):
    req = spark.read.parquet(os.path.join(data_root, "sf0.01", "score_requests.parquet"))
    rows = req.collect()
    got = parse_records(req, keep=("request_id", "received_at", "body")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = brute_record(r["body"])
        assert r["accepted"] == (want is not None), r["body"]
        if want is not None:
            for k, v in want.items():
                assert r[k] == v or (isinstance(v, float) and math.isclose(r[k], v, rel_tol=1e-12)), (k, r[k], v)
        else:
            assert r["error"]
