"""Near, exact and line duplicates against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from lexigraph.llm import exact_dedup, line_dedup, simhash
from lexigraph.llm.components import components


def plain_fingerprint(text: str, n: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    for text in ["", " \n", "One", "one two three", "A b\tC  d e", "É é x y z w v", "a b c d " * 50]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_near_duplicates_equal_all_pairs(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "One"]
    for _ in range(25):
        base = r.choices(words, k=r.randint(30, 300))
        for _ in range(r.randint(1, 8)):
            copy = list(base)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 7 % 1009, t, i) for i, t in enumerate(texts)]
    rows += [rows[9], (None, "lonely text here", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    got = simhash.near_duplicates(docs, words=4, distance=4).collect()
    prints = {(i, t): plain_fingerprint(t or "", 4) for i, t, _ in rows}
    ids = [(i, f) for (i, _), f in prints.items() if i is not None]
    links = [(a, b) for a, f in ids for b, g in ids if a < b and (f ^ g).bit_count() <= 4]
    assert len(links) > 20
    want = plain_components(links, [i for i, _ in ids]) | {None: None}
    assert sorted((str(x["doc_id"]), x["fp"] % 2**64, x["component_id"]) for x in got) == sorted(
        (str(i), prints[i, t], want[i]) for i, t, _ in rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_across_every_leading_part(spark):
    r = random.Random(5)
    base = [r.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in r.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5)}
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    fps = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    got = plain_components([(x["a"], x["b"]) for x in simhash.near_links(fps, 4).collect()], map(signed, prints))
    want = plain_components([(signed(a), signed(b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 4],
                            map(signed, prints))
    assert got == want
    with pytest.raises(ValueError):
        simhash.near_links(fps, 3)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    got = {x["node"]: x["root"] for x in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = plain_components(edges, {n for e in edges for n in e})
    assert got == {n: root for n, root in want.items() if n != root}


def test_exact_duplicates_with_odd_rows(spark):
    texts = [None, "", " \n\t", "a b", "ab", "a b", " a  b ", "x", "A b", "é é", "éé"] + ["many copies"] * 50
    rows = [(100 - i, t, "clash", "clash") for i, t in enumerate(texts)] + [(97, "a b", "", ""), (None, "x", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, best string")
    got = exact_dedup.exact_duplicates(docs).collect()
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i or 0, i))
    want = sorted((str(i), min(groups[bare(t)])[3], len(groups[bare(t)]), hashlib.sha256(bare(t).encode()).hexdigest()) for i, t, *_ in rows)
    assert sorted((str(x["doc_id"]), x["keep_id"], x["group_size"], x["text_sha256"]) for x in got) == want
    assert sum(x["kept"] for x in got) == len(groups)
    assert all(x["doc_id"] == x["keep_id"] for x in got if x["kept"])
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_only_possibly_repeated_rows_are_grouped(spark):
    digests = spark.range(2000).selectExpr("xxhash64(id % 1990) AS h", "id")
    marked = exact_dedup.mark_repeated(digests).toPandas()
    assert len(marked) == 2000
    assert marked[marked["h"].duplicated(keep=False)]["maybe"].all()
    assert marked["maybe"].sum() < 150


def test_boilerplate_is_relative_to_the_site(spark):
    menu = " Home | About "
    rows = [(i, f"{menu}\nstory {i}\n\nshared", "a") for i in range(20)]
    rows += [(100 + i, f"story {i}\n" + ("Home | About" if i == 0 else "other"), "b") for i in range(20)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "Home | About\nshared", "a"), (203, "shared", None)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, keys string")
    out = {x["doc"]["doc_id"]: x for x in line_dedup.drop_boilerplate(docs, ratio=0.5, least_pages=5).collect()}
    assert len(out) == len(rows) and all(x["doc"]["keys"] == "kept" for x in out.values())
    assert out[3]["clean_text"] == "story 3\n" and (out[3]["n_lines"], out[3]["n_dropped"]) == (4, 2)
    assert out[100]["clean_text"] == "story 0\nHome | About"  # one page of this site only
    assert out[105]["clean_text"] == "story 5"
    assert out[200]["clean_text"] is None and out[200]["n_lines"] == 0
    assert out[201]["clean_text"] == "" and out[202]["clean_text"] == "" and out[203]["clean_text"] == "shared"
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    pages = ["Home\nthe same story\nits end"] * 20 + [f"Home\nstory {i}" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(pages)], "doc_id long, text string, source string")
    out = {x["doc"]["doc_id"]: x["clean_text"] for x in line_dedup.drop_boilerplate(docs).collect()}
    assert out == {i: t.removeprefix("Home\n") for i, t in enumerate(pages)}


def test_boilerplate_of_small_sites(spark):
    pages = [f"story {i}\n" + ("menu" if i < 4 else "twice" if i < 6 else f"end {i}") for i in range(15)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(pages)], "doc_id long, text string, source string")
    out = {x["doc"]["doc_id"]: x["clean_text"] for x in line_dedup.drop_boilerplate(docs).collect()}
    assert out == {i: t.removesuffix("\nmenu") for i, t in enumerate(pages)}


def test_native_operators_run_no_python(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    for df in (exact_dedup.exact_duplicates(docs), line_dedup.drop_boilerplate(docs), line_dedup.boilerplate_lines(docs)):
        plan = df._jdf.queryExecution().toString()
        assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_boilerplate_equals_a_count_over_all_pages(spark):
    r = random.Random(4)
    common, rows = [f"menu {i}" for i in range(12)], []
    for i in range(240):
        lines = [r.choice(common[:r.randint(1, 12)]) + r.choice(["", " "]) for _ in range(r.randint(0, 4))]
        rows.append((i, "\n".join([*lines, "", f"text {r.randint(0, 150)}"]), r.choice(["a", "a", "b", "c", None])))
    rows += [(300 + i, rows[0][1], "a") for i in range(90)] + [(400, None, "a"), (401, "", "b"), (402, "menu 0\n" * 5000, "c")]
    pages, holds = {}, {}
    for _, text, host in rows:
        pages.setdefault(host, set()).add(None if text is None else tuple(dict.fromkeys(x.strip(" ") for x in text.split("\n") if x.strip(" "))))
    for host, different in pages.items():
        for page in different:
            for line in page or ():
                holds[host, line] = holds.get((host, line), 0) + 1
    drop = {k for k, n in holds.items() if n >= 3 and n > 0.1 * len(pages[k[0]])}
    want = {i: text and "\n".join(x for x in text.split("\n") if (host, x.strip(" ")) not in drop) for i, text, host in rows}
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(drop) > 10 and len(got) == len(rows)
    assert {x["doc"]["doc_id"]: x["clean_text"] for x in got} == want
