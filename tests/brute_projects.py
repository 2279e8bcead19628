"""Single-machine versions of the project rules, for comparison."""

import duckdb

from brute_documents import latest_files, notebook_cells, sql_file_cells


def table(folder, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def cells_of(files):
    return notebook_cells(files) + sql_file_cells(files)


def deployed_files(folder):
    rows = table(folder, "repo_files")
    last = max(r["loaded_at"] for r in rows)
    best = {}
    for r in rows:
        if r["loaded_at"] < last:
            if r["full_name"] not in best or r["loaded_at"] > best[r["full_name"]]["loaded_at"]:
                best[r["full_name"]] = r
    return list(best.values())


def resolve(folder, cells):
    ids = {}
    for p in table(folder, "projects"):
        ids[p["project_name"]] = min(ids.get(p["project_name"], p["project_id"]), p["project_id"])
    code = {}
    for c in cells:
        if c[2] == "code" and c[3] is not None:
            key = (c[0], c[3])
            if key not in code or c[1] < code[key][1]:
                code[key] = c
    refs = {(r["project_name"], r["full_name"], r["cell_name"], r["sequence_number"])
            for r in table(folder, "project_cells")}
    out = []
    for p, f, n, seq in refs:
        c = code.get((f, n))
        out.append({"project_id": ids.get(p), "project_name": p, "sequence_number": seq,
                    "full_name": f, "cell_name": n, "cell_index": c[1] if c else None,
                    "code": c[4] if c else None, "connection": c[5] if c else None,
                    "resolved": c is not None})
    return out


def objects(resolution):
    out = {}
    for r in resolution:
        if not r["resolved"]:
            continue
        out[(r["project_name"], "package", r["full_name"] + "|" + r["cell_name"])] = r["code"]
        if r["connection"] is not None:
            out[(r["project_name"], "connection", r["connection"])] = None
    return out


def impact(folder):
    new = objects(resolve(folder, cells_of(latest_files(folder))))
    old = objects(resolve(folder, cells_of(deployed_files(folder))))
    users = {}
    for p, k, n in new:
        users.setdefault((k, n), set()).add(p)
    rows = []
    for key in set(new) | set(old):
        p, k, n = key
        if key not in old:
            status = "new"
        elif key not in new:
            status = "removed"
        elif k == "package" and new[key] != old[key]:
            status = "changed"
        else:
            status = "unchanged"
        rows.append((p, k, n, status, tuple(sorted(users.get((k, n), set()) - {p}))))
    return rows


def groups(folder):
    res = resolve(folder, cells_of(latest_files(folder)))
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    links = {}
    for r in table(folder, "project_cells"):
        parent.setdefault(r["project_name"], r["project_name"])
        links.setdefault(("f", r["full_name"]), []).append(r["project_name"])
    for r in res:
        if r["resolved"] and r["connection"] is not None:
            links.setdefault(("c", r["connection"]), []).append(r["project_name"])
    for members in links.values():
        for m in members[1:]:
            union(members[0], m)
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    out = []
    for members in comps.values():
        for p in members:
            out.append((p, min(members), len(members)))
    return out
