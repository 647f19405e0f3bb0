"""Plain-Python reading of framed report files, written from the format rules.

Used only as a brute-force check of the Spark jobs.
"""

import datetime
import re


def blocks(raw):
    text = raw.replace("\r\n", "\n")
    lines = text.split("\n")
    pieces, cur = [], []
    for i, line in enumerate(lines):
        cur.append(line)
        if line == "E_O_R" and i < len(lines) - 1:
            pieces.append("\n".join(cur))
            cur = []
    pieces.append("\n".join(cur))
    out = []
    for p in pieces:
        if not p.strip():
            continue
        ls = p.split("\n")
        nonblank = [x for x in ls if x.strip()]
        n_start = sum(1 for x in ls if x == "S_O_H")
        accepted = bool(nonblank) and nonblank[0] == "S_O_H" and n_start == 1 and ls[-1] == "E_O_R"
        out.append((ls, accepted, n_start))
    return out


def _is_date(s):
    if not re.fullmatch(r"[0-9]{8}", s or "") or s[:4] == "0000":
        return False
    try:
        datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        return True
    except ValueError:
        return False


def parse(ls):
    s = ls.index("S_O_H")
    names_line = ls[s + 1] if s + 1 < len(ls) else None
    values_line = ls[s + 2] if s + 2 < len(ls) else None
    names = [n.replace(" ", "").lower().strip() for n in names_line.split("\t")] if names_line is not None else []
    values = [v.strip() for v in values_line.split("\t")] if values_line is not None else []
    headers = {}
    for i, n in enumerate(names):
        headers[n] = values[i] if i < len(values) else ""
    surplus = len(values) > len(names)
    if "E_O_H" in ls:
        e = ls.index("E_O_H")
        body = ls[e + 1 : len(ls) - 1]
        has_end = True
    else:
        body = ls[s + 3 : len(ls) - 1]
        has_end = False
    return headers, surplus, has_end, "\n".join(body)


def errors(headers, surplus, has_end):
    errs = []
    if not has_end:
        errs.append("no_header_end")
    if surplus:
        errs.append("surplus_values")
    if "checksum" not in headers:
        errs.append("no_checksum")
    src = headers["date"] if "date" in headers else headers.get("principaldate")
    if "date" not in headers and "principaldate" not in headers:
        errs.append("no_date")
    elif not (re.fullmatch(r"[0-9]{8}( .*)?", src, re.S) and _is_date(src[:8])):
        errs.append("bad_date")
    if "recordtype" not in headers:
        errs.append("no_recordtype")
    return errs


def report_rows(files):
    """(file_id, block_no, headers, surplus, has_end, rtext) of every accepted block."""
    out = []
    for file_id, raw in files:
        for k, (ls, accepted, _) in enumerate(blocks(raw), start=1):
            if accepted:
                h, surplus, has_end, rtext = parse(ls)
                out.append((file_id, k, h, surplus, has_end, rtext))
    return out


def datetime_of(h):
    src = h["date"] if "date" in h else h.get("principaldate")
    toks = src.split(" ") if src is not None else []
    d = toks[0] if toks else None
    date = datetime.date(int(d[:4]), int(d[4:6]), int(d[6:])) if d and re.fullmatch(r"[0-9]{8}", d) and _is_date(d) else None
    t = toks[1] if len(toks) > 1 else None
    if "time" in h:
        time = h["time"]
    elif t and re.fullmatch(r"([01][0-9]|2[0-3])[0-5][0-9]", t):
        time = f"{t[:2]}:{t[2:]}:00"
    else:
        time = "00:00:00"
    return date, time


def markers(file_id, raw):
    lines = raw.replace("\r\n", "\n").split("\n")
    out, prev, last = [], None, None
    for i, l in enumerate(lines, start=1):
        if l in ("S_O_H", "E_O_R"):
            if (prev is None and l == "E_O_R") or (prev is not None and l == prev):
                out.append((file_id, i, l))
            prev = l
            last = (i, l)
    if last and last[1] == "S_O_H":
        out.append((file_id, last[0], "missing_end"))
    return out
