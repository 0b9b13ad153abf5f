"""Columns of the ready-made corpus jobs against plain Python, over tables with NULLs and repeated rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from stagekit.llm import queries
from stagekit.llm.secrets import ASSIGN

WORD = re.compile("[^\x20\x09-\x0d]+")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def types_of(df) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def test_document_languages(spark, odd, texts):
    found = queries.document_languages(spark, odd)
    assert types_of(found).startswith("doc_id bigint, held_out boolean, lang_pred string, score double")
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    for key, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(key).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert r["lang_pred"] == "und" or any(c.isalpha() for c in texts[key])


def test_document_secrets(spark, odd, texts):
    found = queries.document_secrets(spark, odd)
    assert types_of(found).startswith(
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    for key, r in rows.items():
        text = texts[key]
        kinds = [("assign", m) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
        kinds += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        kinds += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        base = [f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(kinds, key=lambda x: x[1].start())]
        n = Counter(kind for kind, _ in kinds)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == (n["assign"], n["access"], n["hex"])
        assert r["base_sha256"] == digest(",".join(base))
        assert set(base) <= set(r["spans"].split(",")) | {""}


def test_document_mix(spark, odd, texts):
    found = queries.document_mix(spark, odd)
    assert types_of(found).startswith("doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    size, held = {k: len(WORD.findall(t)) for k, t in texts.items()}, Counter()
    for key, n in size.items():
        held[source[key]] += n
    names = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {name: (3, 1, 2)[k % 3] for k, name in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(size.values())
    while full := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * held[s]}:
        target |= {s: 2.0 * held[s] for s in full}
        free, left = free - full, left - sum(target[s] for s in full)
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken, rows = Counter(), found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], held[s])
        assert r["target"] == pytest.approx(target[s]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    longest = max(size.values())
    assert all(abs(taken[s] - target[s]) <= 2 * longest for s in names)
    assert sorted(map(tuple, queries.document_mix(spark, odd).collect())) == sorted(map(tuple, rows))


def test_document_token_counts_and_pieces(spark, odd, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    counts, coded = queries.document_token_counts(spark, odd), queries.document_pieces(spark, odd)
    assert types_of(counts) == "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    assert types_of(coded) == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    expected, pieces = {}, {}
    for key, text in texts.items():
        n = len(words.encode(text, add_special_tokens=False).ids)
        expected[key] = (key, len(text.encode()), n, n > 1024)
        ids = library.encode(text, add_eos=True)
        pieces[key] = (key, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
    assert {r["doc_id"]: tuple(r) for r in counts.collect()} == expected
    assert {r["doc_id"]: tuple(r) for r in coded.collect()} == pieces


def test_page_url_verdicts(spark, odd):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = queries.page_url_verdicts(spark, odd)
    assert types_of(found).startswith("page_id bigint, host string, path string, rule string, verdict string")
    expected = Counter()
    for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect():
        _, mark, rest = (r["url"] or "").partition("://")
        host, path = re.match("([^/?#]*)([^?#]*)", rest, re.DOTALL).groups() if mark else ("", "")
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [x for x in rules if f".{host}".endswith("." + x.split("/")[0]) and path.startswith(x[x.index("/"):])]
        expected[(r["page_id"], host, path, max(fits, key=len, default=None))] += 1
    rows = found.collect()
    assert Counter(tuple(r)[:4] for r in rows) == expected
    assert all(r["verdict"] == rules[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block") for r in rows)


def test_document_near_duplicates(spark, odd, texts):
    prints = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        prints[key] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    keys = np.array(sorted(prints))
    values = np.array([prints[int(k)] for k in keys], np.uint64)
    near, label = np.bitwise_count(values[:, None] ^ values) <= 3, keys
    while not np.array_equal(label, new := np.where(near, label, keys.max()).min(axis=1)):
        label = new
    found = queries.document_near_duplicates(spark, odd)
    assert types_of(found) == "doc_id bigint, fingerprint string, component_id bigint"
    expected = [(int(k), f"{int(v):016x}", int(c)) for k, v, c in zip(keys, values, label)]
    assert sorted(map(tuple, found.collect())) == expected


def test_document_fingerprints(spark, odd, texts):
    found = queries.document_fingerprints(spark, odd)
    assert types_of(found).startswith(
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    order, rows, same = sorted(texts, reverse=True), {r["doc_id"]: r for r in found.collect()}, defaultdict(set)
    assert rows.keys() == texts.keys()
    for key, following in zip(order, order[1:] + order[:1]):
        r, text = rows[key], texts[key]
        n = len(text) // 3
        edited = text[:len(text) - n] + texts[following][:n]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), digest(edited))
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        same[text].add(r["fingerprint"])
        same[edited].add(r["edited_fingerprint"])
    assert all(len(prints) == 1 for prints in same.values())


def test_nearest_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = [(r[0], np.array(r[1], float)) for r in rows if r[0] is not None and r[1] and None not in r[1]]
    usable = [(key, v) for key, v in usable if np.isfinite(v).all() and v.any()]
    found = queries.nearest_embeddings(spark, odd)
    assert types_of(found) == "query_id bigint, rank int, vec_id bigint, score double"
    got = defaultdict(list)
    for r in sorted(found.collect()):
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    vectors, hits, total = dict(usable), 0, 0
    assert got.keys() == {key for key in vectors if key % 20 == 0}
    for key, nearest in got.items():
        best = sorted((-float(v @ vectors[key]), other) for other, v in usable if other != key)[:20]
        assert [x[0] for x in nearest] == list(range(1, len(best) + 1))
        assert all(score == pytest.approx(float(vectors[other] @ vectors[key])) for _, other, score in nearest)
        assert nearest == sorted(nearest, key=lambda x: (-x[2], x[1]))
        hits, total = hits + len({x[1] for x in nearest} & {x[1] for x in best}), total + len(best)
    assert hits >= 0.98 * total


def test_document_shards(spark, odd, texts):
    found = queries.document_shards(spark, odd)
    assert types_of(found).startswith(
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    )
    null = {r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").where("text IS NULL").select("doc_id").collect()}
    slots, sizes, rows = defaultdict(list), Counter(), found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert r["size"] == len(data) + 16 and r["law"] == "bytes" and r["grown_shard"] is None
        assert r["text_crc32"] == zlib.crc32(data) or r["doc_id"] in null
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in rows)
