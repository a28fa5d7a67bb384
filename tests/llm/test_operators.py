"""The text operators against brute-force versions, over small tables that
hold nulls, empty texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from adpulse.llm import common, decontamination, exact_dedup, language, repeats, scoring, secrets, sharding, simhash, tokens, warc
from adpulse.llm.components import components
from adpulse.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts, ids=None):
    """Documents with columns named like those that the operators add."""
    rows = [(i, t, "s", 1, "x", True) for i, t in zip(ids or range(len(texts)), texts)]
    schema = "doc_id long, text string, source string, bits long, row string, kept boolean"
    return spark.createDataFrame(rows, schema)


def pairs(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Made-up texts: copies that differ in case only, gaps, a long one."""
    base = "The quick brown Fox jumps over the lazy dog and runs far away from here"
    texts = [base, base.upper(), base + " É", base + " é", "", None, " \n", "a", "ÉA", "Éa", "a b", "word " * 40_000]
    return table(spark, [*texts, base], [*range(len(texts)), 0])


def same(got, expected):
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (31, 37)])
def test_equal_texts(spark, odd_texts, odd_dir, primes):
    for docs in (odd_texts, read_table(spark, odd_dir, "documents"), odd_texts.limit(0)):
        groups = defaultdict(list)
        rows = [(i, t.translate(LOWER).encode()) for i, t in pairs(docs)]
        for i, text in rows:
            groups[text].append(i)
        same(
            exact_dedup.equal_texts(docs, primes=primes).collect(),
            [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t).hexdigest()) for i, t in rows],
        )


def test_fingerprints_of_pieces_combine():
    powers = exact_dedup.chunk_powers()
    text = random.Random(1).randbytes(100_000)
    left, right = (exact_dedup.fingerprint(part, powers) for part in (text[:33_333], text[33_333:]))
    joined = tuple(exact_dedup.combine(left[i], right[i], 66_667, i) for i in (0, 1))
    assert joined == exact_dedup.fingerprint(text, powers)


def _plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    width = min(3, len(words))
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, distance):
    """The least number of each component, over all pairs."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    root = list(range(len(values)))
    changed = True
    while changed:
        new = [min(root[j] for j in np.flatnonzero(near[i])) for i in range(len(values))]
        changed, root = new != root, new
    return root


def test_simhash_groups(odd_texts):
    rows = pairs(odd_texts)
    prints = np.array([_plain_simhash(t) for _, t in rows], dtype=np.uint64)
    root = _groups(prints, 3)
    least = {r: min(i for (i, _), q in zip(rows, root) if q == r) for r in root}
    same(simhash.near_duplicates(odd_texts).collect(), [(i, f"{int(p):016x}", least[r]) for (i, _), p, r in zip(rows, prints, root)])


@pytest.mark.parametrize("bucket_rows", [1024, 4])
def test_near_links_lose_no_group(spark, bucket_rows):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(c) for c in centres} | {int(rng.integers(0, 1 << 63)) for _ in range(60)}
    for centre in centres:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(int(centre) ^ sum(1 << int(b) for b in flips))
    values = np.array(sorted(prints), dtype=np.uint64)
    signed = values.view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 3, bucket_rows)
    found = {r["node"]: r["root"] for r in components(links).collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for value, root in zip(signed, _groups(values, 3)):
        groups[found.get(value, value)].add(value)
        expected[root].add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1)],
        [(2, 1), (3, 1), (1, 2), (5, 4)],
        [(i, i + 1) for i in range(40)],
        [(a, b) for a, b in np.random.default_rng(3).integers(0, 90, (60, 2)).tolist()],
    ],
    ids=["none", "loop", "stars", "path", "random"],
)
def test_components_hang_on_their_least_node(spark, links):
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}


def _plain_passages(rows, items, window):
    windows = defaultdict(set)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    for item, text in items:
        words = split(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield i, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_words", [200_000, 300])
def test_benchmark_passages(spark, odd_dir, odd_texts, block_words):
    benchmark = read_table(spark, odd_dir, "benchmark").select("item_id", "text")
    short = spark.createDataFrame([(900, "quick BROWN-fox"), (901, None), (902, " - "), (903, "erber")], "item_id long, text string")
    for docs in (odd_texts, read_table(spark, odd_dir, "documents")):
        items = benchmark.union(short)
        found = decontamination.find_passages(docs, items, block_words=block_words).drop("passages")
        same(found.collect(), _plain_passages(pairs(docs), [tuple(r) for r in items.collect()], 13))


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    models = language.fit(docs.filter("doc_id % 3 != 1"))
    found = language.identify(docs.filter("doc_id % 3 = 1"), models, keep=F.col("lang")).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    assert sum(r["accepted"] for r in found) >= 0.99 * len(found)
    odd = table(spark, [None, "", "12 !?", "Привет, как дела сегодня"])
    assert [(r["lang_pred"], r["accepted"]) for r in language.identify(odd, models).limit(3).collect()] == [("und", False)] * 3
    assert language.drop_rejected(odd, models).count() == 0
    untaught = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd, untaught).collect()} == {"und"}


def test_tokens_equal_tiktoken_and_decode(spark, odd_texts, odd_dir):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("known", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    more = table(spark, ["I'll don't 1²  x\x1c y  ", "a" * 5_000, "中文 <|endoftext|>\n\n b", "x1" * 900])
    for docs in (odd_texts, more, read_table(spark, odd_dir, "documents")):
        decoded = tokens.decode(tokens.encode(docs, ranks), ranks).collect()
        expected = [(i, np.array(known.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in pairs(docs)]
        same([(r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in decoded], expected)


def _plain_repeats(rows, length=200):
    counts = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    for doc, text in rows:
        marks, done = bytearray(len(text)), 0
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                marks[max(i, done) : i + length] = b"\1" * (i + length - max(i, done))
                done = i + length
        kept = bytes(b for b, m in zip(text, marks) if not m)
        yield doc, len(text), sum(marks), len(re.findall(b"\1+", marks)), kept


@pytest.mark.parametrize("sorted_rows", [4096, 3])
def test_repeated_passages(spark, sorted_rows):
    """Made-up texts: passages around the least length in other surroundings."""
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("ab cdéfgh") for _ in range(n))
    passages = [noise(230), noise(400), noise(199), noise(200), "x" * 700, "ab" * 150]
    texts = [noise(rng.randint(0, 300)) + rng.choice(passages) + noise(rng.randint(0, 250)) + rng.choice(passages)[:350] for _ in range(50)]
    docs = table(spark, [None, "", noise(150), *texts, texts[5], texts[6]], [*range(54), None])
    found = repeats.remove_repeats(docs, sorted_rows=sorted_rows).select("doc_id", "n_bytes", "n_removed", F.size("spans"), "kept").collect()
    same([(*r[:4], bytes(r[4])) for r in found], _plain_repeats([(i, t.encode()) for i, t in pairs(docs)]))


PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def test_secrets(spark, odd_dir):
    """Made-up credentials, one in two sources' texts."""
    texts = [
        "token=api_key:12345678 ééé password: 'abcdefgh12'", None, "", "AKIA" + "A1" * 9 + " secret==xxxxxxxx",
        "𝒳𝒳 " + "0f" * 20 + '\nTOKEN = "9aJ8sdk2LQ0x"', "again 9aJ8sdk2LQ0x PassWord=zK3j2l9Qx7", "token=zK3j2l9Qx7",
    ]
    made = table(spark, [*texts, texts[0]], [*range(len(texts)), 0]).withColumn("source", F.when(F.col("doc_id") == 6, "other").otherwise("s"))
    for docs in (made, read_table(spark, odd_dir, "documents")):
        expected = []
        for i, text in pairs(docs):
            spans = sorted((m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(PATTERNS) for m in p.finditer(text) if len(m[g]) >= least)
            listed = ",".join(f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in spans)
            expected.append((i, *(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
        found = secrets.scan_secrets(docs)
        same(found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect(), expected)
    live = {r["doc_id"]: r["n_live"] for r in secrets.scan_secrets(made).collect()}
    assert live[4] == 1 and live[5] == 0 and live[6] == 0  # the last two share a value


def test_secrets_of_one_owner_are_live_in_all_repositories(spark):
    """Made-up credentials."""
    held = [("token=9aJ8sdk2LQ0x", "r1", "a"), ("token=9aJ8sdk2LQ0x", "r2", "a"), ("token=zK3j2l9Qx7", "r1", "a"), ("token=zK3j2l9Qx7", "r3", "b")]
    held += [("token=Wm4t8Yb1Ze", "r1", None), ("token=Wm4t8Yb1Ze", "r2", None), ("token=Hn5c7Rv2Kd", "r2", None)]
    docs = spark.createDataFrame([(i, *h) for i, h in enumerate(held)], "doc_id long, text string, repository string, owner string")
    found = secrets.scan_secrets(docs, repository_col="repository", owner_col="owner").collect()
    assert [r["n_live"] for r in sorted(found)] == [1, 1, 0, 0, 0, 0, 1]


def test_shards_are_even_whole_and_gapless(spark, odd_dir, odd_texts):
    docs = read_table(spark, odd_dir, "documents")
    crowd = table(spark, ["the same text"] * 500 + [f"text {i}" for i in range(500)])
    for rows, shards in ((docs, 8), (crowd, 8), (odd_texts, 3), (odd_texts.limit(0), 4)):
        found = sharding.shard_by_bytes(rows, shards).collect()
        same([r[:3] for r in found], [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in pairs(rows)])
        slots, sizes = defaultdict(list), Counter()
        for r in found:
            slots[r["shard"]].append(r["slot"])
            sizes[r["shard"]] += r["size"]
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert not found or max(sizes.values()) <= sum(sizes.values()) / shards * 1.03 + max(r["size"] for r in found)


def test_archives_read_back(spark, scratch):
    pages = spark.createDataFrame(
        [(i, f"http://x/{i} \r\nA: b", h) for i, h in enumerate(["<p>one</p>" * 50, "é", None, "", "<p>one</p>" * 50, "é\r\n\r\n", "z" * 300_000] * 3)],
        "page_id long, url string, html string",
    )
    warc.write_archives(warc.with_originals(pages), scratch, archive_bytes=10_000)
    records = {r["record_id"]: r for r in warc.read_archives(spark, scratch).collect()}
    rows = [(r["page_id"], (r["html"] or "").encode()) for r in pages.collect()]
    assert len(records) == len(rows)
    for page, html in rows:
        record, last = records[f"urn:page:{page}"], max(i for i, h in rows if h == html)
        assert record["problem"] is None and record["payload_bytes"] == len(html)
        assert record["payload_digest"] == warc.payload_digest(html)
        if page == last:
            assert record["record_type"] == "response" and bytes(record["payload"]) == html
        else:
            assert record["record_type"] == "revisit" and record["refers_to"] == f"urn:page:{last}"


def test_damaged_archives_are_reported():
    """Deliberately corrupted records, made for this test."""
    record = warc.make_record("urn:page:1", "http://x", b"hello")
    archive = b"".join(warc.pack([record] * 3))
    assert [r for _, r in warc.unpack(archive)] == [record] * 3
    assert [r for _, r in warc.unpack(archive[:-3])][-1] is None
    assert warc.parse_record(record)["payload"] == b"hello" and "problem" not in warc.parse_record(record)
    assert "length" in warc.parse_record(record[:-1])["problem"]
    assert "headers" in warc.parse_record(record.replace(b"WARC-Type", b"X"))["problem"]
    assert warc.parse_record(record.replace(b"hello", b"jello"))["problem"] == "payload digest"


def test_scores_tell_held_out_texts_like_the_target(spark):
    """Made-up texts over two sets of words; half of the first kind is labelled."""
    rng = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(60)] for k in "ab"]
    texts = [" ".join(rng.choices(kinds[i % 2], k=50)) for i in range(200)]
    docs = table(spark, [*texts, None, "...", ""])
    wanted = spark.createDataFrame([(i,) for i in range(0, 100, 2)] * 2 + [(999,)], "doc_id long")
    scores = {r["doc_id"]: r for r in scoring.score_documents(docs, wanted).collect()}
    assert max(scores[i]["score"] for i in range(100, 200, 2)) < min(scores[i]["score"] for i in range(101, 200, 2))
    assert scores[0]["n_tokens"] == 50 and all(scores[i]["score"] is None for i in (200, 201, 202))
    none = scoring.score_documents(docs, wanted.limit(0)).filter("score IS NOT NULL").collect()
    assert all(abs(r["score"]) < 20 for r in none)


def _plain_scores(rows, wanted):
    """Both losses of each document, by dictionaries of exact counts."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))
    counts = [[(Counter(), Counter()) for _ in "tb"] for _ in range(2)]
    for i, text, fold in rows:
        words = split(text)
        for own in counts[fold][0 if i in wanted else 1 :]:
            own[0].update(words)
            own[1].update(zip(words, words[1:]))
    vocabularies = [{w for w, n in target[0].items() if n > 1} for target, _ in counts]
    totals = [[(single.total(), sum(n for w, n in single.items() if w not in known)) for single, _ in models] for models, known in zip(counts, vocabularies)]
    for i, text, fold in rows:
        words, losses, known = split(text), [], vocabularies[1 - fold]
        for (single, double), (total, unknown) in zip(counts[1 - fold], totals[1 - fold]):
            loss = 0
            for before, word in zip([None, *words], words):
                share = ((single[word] if word in known else unknown) + 0.1) / (total + 0.1 * (len(known) + 1))
                loss -= np.log(0.6 * double[before, word] / single[before] + 0.4 * share if single[before] else share)
            losses.append(loss / len(words) if words else None)
        yield i, len(words), *losses


@pytest.mark.parametrize("id_bits, chunk_words, part_keys, stretch", [(8, 1 << 21, 1 << 20, 1 << 20), (common.ID_BITS, 4000, 5000, 200)])
def test_scores_come_from_exact_counts(spark, odd_dir, monkeypatch, id_bits, chunk_words, part_keys, stretch):
    """Made-up texts whose words and pairs outnumber any small table."""
    for name, value in (("ID_BITS", id_bits), ("CHUNK_WORDS", chunk_words), ("PART_KEYS", part_keys), ("_STRETCH", stretch)):
        monkeypatch.setattr(common if name == "ID_BITS" else scoring, name, value)
    rng = random.Random(4)
    texts = [" ".join(f"W{int(rng.paretovariate(0.6)) % 50_000}" for _ in range(rng.randint(0, 60))) for _ in range(300)]
    made = table(spark, [*texts, "w1 W2, w1 é", "", texts[0]], [*range(300), None, 300, 0]).repartition(3)
    for docs in (made, read_table(spark, odd_dir, "documents")):
        wanted = docs.select("doc_id").filter("doc_id % 3 = 0")
        rows = [(r[0], r[1] or "", r[2]) for r in docs.select("doc_id", "text", F.expr("pmod(xxhash64(doc_id), 2)")).collect()]
        order = lambda r: (str(r[0]), r[1], r[2] or 0)
        expected = sorted(_plain_scores(rows, {r[0] for r in wanted.collect()}), key=order)
        found = sorted((tuple(r)[:4] for r in scoring.score_documents(docs, wanted).collect()), key=order)
        assert [(*r[:2], r[2] is None, r[3] is None) for r in found] == [(*r[:2], not r[1], not r[1]) for r in expected]
        assert [x for r in found if r[1] for x in r[2:]] == pytest.approx([x for r in expected if r[1] for x in r[2:]], rel=1e-9)


def test_documents_that_share_an_id_are_judged_one_by_one(spark):
    clean = "a text that nothing else repeats and that no benchmark item holds"
    passage = " ".join(f"q{i}" for i in range(20))
    docs = table(spark, [clean, "Copied", "copied", passage, clean, "copied", "none has an id"], [1, 1, 2, 1, 1, 2, None])
    benchmark = spark.createDataFrame([("i", passage)], "item_id string, text string")
    left = exact_dedup.drop_equal_texts(docs)
    same(pairs(left), [(1, clean), (2, "copied"), (1, passage), (None, "none has an id")])
    same(pairs(decontamination.drop_contaminated(left, benchmark)), [(1, clean), (2, "copied"), (None, "none has an id")])
    same(pairs(simhash.drop_near_duplicates(left)), pairs(left))
    assert left.schema == docs.schema


def test_filters_keep_all_columns(spark, odd_texts, odd_dir):
    benchmark = read_table(spark, odd_dir, "benchmark")
    for kept in (
        exact_dedup.drop_equal_texts(odd_texts),
        simhash.drop_near_duplicates(odd_texts),
        decontamination.drop_contaminated(odd_texts, benchmark),
    ):
        assert kept.schema == odd_texts.schema and kept.count() > 0
        assert kept.exceptAll(odd_texts).count() == 0


@pytest.mark.parametrize("n", [10**k for k in range(3, 13)])
def test_simhash_buckets_stay_small_at_any_size(n):
    """Among random fingerprints, however many, a bucket's members fit in one comparison."""
    parts = [list(range(i, i + 16)) for i in range(0, 64, 16)]
    within = np.cumsum([math.comb(16, t) for t in range(4)]) / 2**16
    masks = simhash.cheapest_masks(parts, np.tile(within * n * (n - 1) / 2, (4, 1)), n, 3)
    assert max(n / 2 ** mask.bit_count() for mask in masks) < simhash.BUCKET_ROWS / 2
    assert len(masks) <= 64


def test_wide_simhash_parts_lose_no_group(spark, monkeypatch):
    """With keys for nothing, the search takes the parts with the fewest candidates."""
    monkeypatch.setattr(simhash, "KEY_COST", 0)
    test_near_links_lose_no_group(spark, 1024)


def test_benchmark_passages_are_cut(spark):
    """The texts are made up: long passages always go, short ones from short texts only."""
    item = " ".join(f"w{i}" for i in range(60))
    words, filler = item.split(), " ".join(f"x{i}" for i in range(2000))
    short = " ".join(words[:13])
    texts = [f"é {item.upper()}, end", f"a, {short}! b", f"{filler} {short}", f"{filler} {item} {filler}", None, "", "w1 w2"]
    docs = table(spark, [*texts, texts[0]], [*range(len(texts)), 0])
    benchmark = spark.createDataFrame([("q", item), ("none", None)], "item_id string, text string")
    found = decontamination.cut_passages(docs, benchmark)
    assert found.columns == docs.columns
    kept = ["é , end", "a, ! b", texts[2], f"{filler}  {filler}", None, "", "w1 w2"]
    same([(r["doc_id"], r["text"]) for r in found.collect()], [*enumerate(kept), (0, kept[0])])
    assert decontamination.cut_passages(docs.limit(0), benchmark).count() == 0


def test_language_of_long_texts_only_is_learned(spark):
    """Made-up words; the second language has no text short enough to be sampled whole."""
    rows = [(i, "the cat sat on the mat " * 5, "en") for i in range(10)] + [(10 + i, "zwölf boxkämpfer jagen " * 1000, "de") for i in range(3)]
    models = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.identify(["the mat", "boxkämpfer jagen"])[0] == ["en", "de"]
