"""The jobs over whole tables return the columns they promise, as plain Python computes them."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlab.llm import queries
from creditlab.llm.batches import tokenizer_file
from creditlab.llm.byte_pairs import read_ranks
from creditlab.llm.pretokens import PATTERN
from test_near_duplicates import least_fellow
from test_quality import by_hand as measures_by_hand
from test_repeated_passages import by_hand as passages_by_hand


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, small_dir):
    return os.path.join(os.path.dirname(small_dir), request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Texts by key; keys are unique in these tables."""
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(found) -> dict[int, tuple]:
    """Rows by their first column; each key has one."""
    collected = found.collect()
    by_key = {row[0]: tuple(row)[1:] for row in collected}
    assert len(by_key) == len(collected)
    return by_key


def test_token_counts(spark, folder, texts):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    counts = dict(zip(texts, (len(each.ids) for each in library.encode_batch(list(texts.values()), add_special_tokens=False))))
    assert rows(queries.count_tokens(spark, folder)) == {key: (len(text.encode()), counts[key], counts[key] > 512) for key, text in texts.items()}


def test_encoding(spark, folder, texts):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")), special_tokens={})
    ids = {key: library.encode_ordinary(text) for key, text in texts.items()}
    assert rows(queries.encode_documents(spark, folder)) == {
        key: (len(ids[key]), digest(",".join(map(str, ids[key]))), digest(text)) for key, text in texts.items()
    }


def test_quality_scores(spark, folder, texts):
    found = rows(queries.score_documents(spark, folder))
    assert found.keys() == texts.keys()
    for key, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(key).encode()) % 3 == 1) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_quality_rules(spark, folder, texts):
    found = rows(queries.judge_documents(spark, folder))
    assert found.keys() == texts.keys()
    for key, (*measures, failed, kept, _) in found.items():
        assert tuple(measures) == measures_by_hand(texts[key])
        assert failed == (measures[0] < 50 or 2 * measures[4] > measures[0]) and not (failed and kept)


def test_near_duplicates(spark, small_dir):
    given = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    prints = []
    for text in given.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    groups, keys = least_fellow(prints, 4), list(given)
    least = defaultdict(lambda: max(keys))
    for key, group in zip(keys, groups):
        least[group] = min(least[group], key)
    assert rows(queries.find_near_duplicates(spark, small_dir)) == {
        key: (f"{each:016x}", least[group]) for key, each, group in zip(keys, prints, groups)
    }


def test_benchmark_passages(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words_of(text: str | None) -> list[str]:
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    owners: defaultdict[tuple, set] = defaultdict(set)
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = words_of(row.text)
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            owners[tuple(words[i : i + 10])].add(row.item_id)
    sizes = {len(window) for window in owners}
    wanted = {}
    for key, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in owners:
                    hit |= set(range(i, i + size))
                    items |= owners[tuple(words[i : i + size])]
        items = sorted(str(item) for item in items if item is not None)
        wanted[key] = len(words), len(hit), len(items), digest(",".join(items)), bool(hit)
    assert rows(queries.find_benchmark_passages(spark, folder)) == wanted


def test_secrets(spark, folder, texts):
    forms = {
        "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+"),
    }
    found = rows(queries.find_secrets(spark, folder))
    assert found.keys() == texts.keys()
    for key, (*counts, base, spans) in found.items():
        known = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, form) in enumerate(forms.items())
            for m in form.finditer(texts[key]) if len(m[m.lastindex or 0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]
        ]
        listed = [each for *_, each in sorted(known)]
        assert counts == [sum(each.startswith(kind) for each in listed) for kind in forms]
        assert base == digest(",".join(listed))
        assert [span for span in spans.split(",") if span and not span.startswith("random")] == listed


def test_shards(spark, folder, texts):
    found = queries.shard_documents(spark, folder).collect()
    assert sorted(row.doc_id for row in found) == sorted(texts)
    slots = defaultdict(list)
    for row in found:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (len(content) + 8, zlib.crc32(content), "key")
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        slots[row.shard].append(row.slot)
    assert all(sorted(each) == list(range(len(each))) for each in slots.values())


def test_repeated_passages(spark, small_dir):
    given = {row.doc_id: row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) < 20000").collect()}
    kept = spark.createDataFrame(list(given.items()), "doc_id bigint, text string")
    folder = f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/passages"
    kept.write.mode("error").parquet(f"{folder}/documents.parquet")
    assert rows(queries.cut_repeated_passages(spark, folder)) == {
        key: (size, sum(b - a for a, b in spans), len(spans), digest(rest))
        for key, (size, spans, rest) in zip(given, passages_by_hand(list(given.values()), 200))
    }


def test_pages(spark, folder):
    pages = Counter((row.page_id, row.url) for row in spark.read.parquet(f"{folder}/pages.parquet").collect())
    found = queries.extract_pages(spark, folder)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    collected = found.collect()
    assert Counter((row.page_id, row.url) for row in collected) == pages
    assert all(row.n_chars == len(row.text) for row in collected) and any(row.n_chars > 200 for row in collected)


def test_addresses(spark, folder):
    found = queries.judge_urls(spark, folder).collect()
    urls = {row.page_id: row.url for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert sorted(row.page_id for row in found) == sorted(urls)
    for row in found:
        parts = re.search(r"://([^/?#]*)([^?#]*)", urls[row.page_id] or "", re.S)
        host = re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]) if parts else ""
        path = parts[2] if parts else ""
        fitting = [
            (len(rule), rule, verdict) for rule, verdict in queries.URL_RULES
            if f".{host}".endswith(f".{rule.split('/', 1)[0]}") and path.startswith(f"/{rule.split('/', 1)[1]}")
        ]
        assert (row.host, row.path, row.rule) == (host, path, max(fitting)[1] if fitting else None)
        assert row.verdict == max(fitting)[2] if fitting else row.verdict in ("allow", "block")


def test_embeddings(spark, folder):
    found = queries.whiten_embeddings(spark, folder)
    usable = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").count()
    summary = found.agg(F.count("vec_id"), F.countDistinct("vec_id"), F.max("component"), F.max("identity_error"), F.min("n")).first()
    assert tuple(summary)[:3] == (32 * usable, usable, 32) and summary[3] < 1e-4 and summary[4] == usable
