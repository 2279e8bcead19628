"""Straightforward single-machine versions of the document rules, for comparison."""

import json
import re

import duckdb

PLACEHOLDER = re.compile(r"/\*\$\{([^}]+)\}\*/(.*?)/\*\*/|<#\$\{([^}]+)\}#>(.*?)<##>"
                         r"|\$\{([^}]+)\}", re.S)


def latest_files(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY full_name "
        f"ORDER BY loaded_at DESC) rn FROM read_parquet('{folder}/repo_files.parquet')) "
        f"WHERE rn = 1").fetchall()
    cols = ["full_name", "base_name", "extension", "last_write_time", "length", "contents",
            "loaded_at"]
    return [dict(zip(cols, r)) for r in rows]


def _text(f):
    t = f["contents"]
    return t[1:] if t.startswith("\ufeff") else t


def notebook_cells(files):
    out = []
    for f in files:
        if f["extension"].lower() != "ipynb" or f["contents"] is None:
            continue
        try:
            doc = json.loads(_text(f))
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("cells"), list):
            out.append((f["full_name"], None, None, None, None, None, None, True))
            continue
        heading = None
        for i, c in enumerate(doc["cells"]):
            src = c.get("source")
            code = "".join(src) if isinstance(src, list) else src
            meta = (c.get("metadata") or {}).get("jobcell") or {}
            name = None
            if c.get("cell_type") == "code":
                name = meta.get("cell_name", heading)
            out.append((f["full_name"], i, c.get("cell_type"), name, code,
                        meta.get("connection"), meta.get("pattern"), False))
            if c.get("cell_type") == "markdown" and code:
                heads = [ln for ln in code.split("\n") if ln.startswith("#")]
                if heads:
                    heading = heads[-1].lstrip("#").strip()
    return out


def sql_file_cells(files):
    out = []
    for f in files:
        if f["extension"].lower() != "sql" or f["contents"] is None:
            continue
        text = _text(f)
        header, code = None, text
        m = re.match(r"\s*/\*(.*?)\*/", text, re.S)
        if m:
            try:
                doc = json.loads(m.group(1))
            except ValueError:
                doc = None
            if isinstance(doc, dict) and isinstance(doc.get("jobcell"), dict):
                header = doc["jobcell"]
                code = text[m.end():].lstrip()
        h = header or {}
        out.append((f["full_name"], 0, "code", h.get("cell_name"), code, h.get("connection"),
                    h.get("pattern"), False))
    return out


def placeholders(code):
    out = []
    for m in PLACEHOLDER.finditer(code):
        if m.group(1) is not None:
            out.append((m.group(0), m.group(1), "comment", m.group(2)))
        elif m.group(3) is not None:
            out.append((m.group(0), m.group(3), "script", m.group(4)))
        else:
            out.append((m.group(0), m.group(5), "bare", None))
    return out


def bind(code, values):
    unresolved = set()

    def repl(m):
        if m.group(1) is not None:
            name, default, syntax = m.group(1), m.group(2), "comment"
        elif m.group(3) is not None:
            name, default, syntax = m.group(3), m.group(4), "script"
        else:
            name, default, syntax = m.group(5), None, "bare"
        if name in values:
            v = values[name]
            if default is not None and default.startswith("'") and default.endswith("'"):
                return "'" + v.replace("'", "''") + "'"
            return v
        if syntax == "bare":
            unresolved.add(name)
            return m.group(0)
        return default

    return PLACEHOLDER.sub(repl, code), sorted(unresolved)
