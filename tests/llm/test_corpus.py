"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import timeit

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callwise.llm import archives, components, decontaminate, dialogues, language, pieces, pii, quality, simhash, syncmers, token_files
from callwise.llm.queries import personal_data

DOCS = "doc_id long, text string, score string, component_id string"
ODD = [(1, None, "x", None), (2, "", None, "y"), (None, "one two three", "", ""), (3, "one two three", "", ""), (3, "one two three", "", ""), (4, "é " * 30_000, None, None)]


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_components_reach_the_smallest_node(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(5, 7), (7, 5), (9, 9), (7, 30)]
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 5 for k in [7, *range(20, 41)]}


def slow_fingerprint(text: str) -> int:
    ws = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    runs = [b" ".join(ws[k:k + 4]) for k in range(max(1, len(ws) - 3))] if ws else []
    h = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_count_every_shingle():
    for text in ["", " \n", "One", "a b c d a b c d a b c d e", words(1, 700), "É x y\tz\x0bw v"]:
        assert simhash.fingerprint_of(text) == slow_fingerprint(text)


def test_close_pairs_are_those_of_brute_force():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.array([int(draw.choice(base)) ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 7))) for _ in range(300)], np.uint64)
    ends = np.repeat([100, 101, 300], [100, 1, 199])
    want = {(i, j) for i in range(300) for j in range(i + 1, ends[i]) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 4}
    assert set(zip(*(x.tolist() for x in simhash.close_pairs(prints, ends, 4)))) == want and want


def test_no_link_is_lost_in_small_or_split_buckets(spark):
    draw = random.Random(5)
    prints = sorted({draw.getrandbits(63) ^ 0 for _ in range(30)})
    prints = sorted({p ^ sum(1 << draw.randrange(63) for _ in range(draw.randint(0, 4))) for p in prints for _ in range(12)})
    root = {p: p for p in prints}
    for _ in prints:
        new = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        if new == root:
            break
        root = new
    for rows in (2048, 5):
        links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), block_rows=rows)
        got = {r["node"]: r["root"] for r in components.components(links).collect()}
        assert {p: got.get(p, p) for p in prints} == root


def test_near_duplicates_of_odd_rows(spark):
    rows = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(ODD, DOCS)).collect()}
    assert rows[1, "0" * 16] == rows[2, "0" * 16] == 1
    assert {v for (k, _), v in rows.items() if k in (None, 3)} == {3}
    kept = simhash.deduplicated(spark.createDataFrame(ODD, DOCS))
    assert kept.columns == ["doc_id", "text", "score", "component_id"] and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_language_of_held_out_texts_and_odd_rows(spark):
    texts = [(f"the {words(k, 3)} of and the with", "en") for k in range(60)] + [(f"der {words(k, 3)} und die nicht ein", "de") for k in range(60)]
    model = language.fit(spark.createDataFrame([*texts, (None, "en"), ("x", None)], "text string, lang string"))
    ask = [("the house of the king",), ("nicht der und die",), ("thewith andof",), (None,), ("12 !!",)]
    got = [r["p"] for r in spark.createDataFrame(ask, "text string").coalesce(1).select(language.predict(F.col("text"), model, spark).alias("p")).collect()]
    assert [g["lang_pred"] for g in got] == ["en", "de", "en", "und", "und"] and all(0 <= g["score"] <= 1 for g in got)
    empty = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert spark.createDataFrame(ask, "text string").select(language.predict(F.col("text"), empty, spark)["lang_pred"]).distinct().collect() == [("und",)]


def test_the_model_knows_every_character_sequence_of_its_words(spark):
    marked = "^abcab$"
    model = language.fit(spark.createDataFrame([("Abcab", "en")], "text string, lang string"))
    assert set(model.grams) == {marked[a:a + n] for n in range(1, 5) for a in range(len(marked) - n + 1)}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(k, words(100 + k, 25 + k)) for k in range(20)] + [(90, None), (91, "")]
    held = [(k, f"{words(200 + k, 90)}. {items[k][1].upper()}! {words(300 + k, 200)}", "", "") for k in range(0, 20, 2)]
    half = (50, " ".join(items[1][1].split()[:12]) + " " + words(9, 80), "", "")
    docs, tests = spark.createDataFrame([*held, half, *ODD], DOCS), spark.createDataFrame(items, "item_id long, text string")
    for index_words in (50_000, 60):
        got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, tests, index_words=index_words).collect()}
        assert got == {(k, k) for k in range(0, 20, 2)}
    assert decontaminate.without_contaminated(docs, tests).count() == 1 + len(ODD)
    assert decontaminate.contaminated(docs, tests.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def slow_spans(text: str) -> str:
    def fits(kind: str, hit: str) -> bool:
        d = [int(c) for c in hit if c.isdigit()]
        luhn = sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")), "card": 12 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]

    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if fits(kind, m[0])]
    return ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_patterns_match_plain_regular_expressions(spark):
    draw = random.Random(8)
    bits = ["a.b@c.de", "x@y", "@", "+1 (476) 555-6291", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.256", "010.0.0.1", "1.2.3.4.5.6.7.8", " ", "-", "é😀", "_", "12", "+", ".", "a@b.c_d@e.f"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 9))) for _ in range(600)] + ["", "9" * 20_000, "a" * 50_000 + "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", pii.described(pii.patterned(F.col("text"))).alias("s")).collect()
    assert {r["k"]: r["s"] for r in rows} == {k: slow_spans(t) for k, t in enumerate(texts)}


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    text = "call +1 476 555 62 91 or +1 476 555 62 92, mail a@b.example, c@d.example and e@f.example, host 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None), (3, "nobody")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r[0]: tuple(r)[1:5] for r in personal_data(spark, str(tmp_path)).collect()}
    assert counts == {1: (3, 1, 0, 2), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0)}


def test_terms_that_reveal_a_person_go_and_common_ones_stay(spark):
    near = [(k, f"{words(k, 5)} please ask Quillfeather at q.f@mail.example about it {words(50 + k, 5)}") for k in range(5)]
    rest = [(100 + k, f"please ask about it {words(900 + k, 8)}") for k in range(300)]
    found = pii.find(spark.createDataFrame([*near, *rest, (999, None)], "doc_id long, text string"))
    texts = {r["doc_id"]: r["t"] for r in found.select("doc_id", pii.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert len(texts) == 306 and texts[999] is None
    assert all("Quillfeather" not in texts[k] and "please ask" in texts[k] and "<EMAIL>" in texts[k] for k in range(5))
    assert all(texts[k] == t for k, t in rest)


def test_a_revealing_term_goes_wherever_it_stands(spark):
    near = [(k, f"Quillfeather {words(k, 3)} q.f@mail.example {words(50 + k, 90)} said quillfeather, {words(70 + k, 3)}") for k in range(4)]
    far = (4, f"q.f@mail.example {words(60, 90)} Quillfeather")
    rest = [(100 + k, words(900 + k, 8)) for k in range(300)]
    found = pii.find(spark.createDataFrame([*near, far, *rest], "doc_id long, text string"))
    texts = {r["doc_id"]: r["t"] for r in found.select("doc_id", pii.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert len(texts) == 305 and not any("quillfeather" in t.lower() for t in texts.values())


def test_copies_of_a_text_hide_no_revealing_term(spark):
    near = [(k, f"{words(k, 5)} ask Quillfeather at q.f@mail.example {words(50 + k, 5)}") for k in range(3)]
    rest = [(100 + k, words(900 + k, 8)) for k in range(300)]
    found = pii.find(spark.createDataFrame([*near, *[near[0]] * 200, *rest], "doc_id long, text string"))
    texts = [r["t"] for r in found.select(pii.sanitised(F.col("text"), F.col("spans")).alias("t")).collect()]
    assert len(texts) == 503 and not any("Quillfeather" in t for t in texts)


def test_fingerprints_of_documents_and_their_neighbours(spark):
    rows = [(10 * k, words(k, 30 + k)) for k in range(40)] + [(5000, None), (5001, words(3, 33))]
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    got = {r["doc_id"]: r for r in syncmers.edited_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        assert got[doc]["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert got[doc]["n_chars"] == len(text) and 0 <= got[doc]["near_next"] <= 1
    assert got[30]["fingerprint"] == got[5001]["fingerprint"]
    assert syncmers.edited_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_an_anchor_needs_nothing_around_it(spark):
    inner = words(4, 60)
    rows = spark.createDataFrame([(inner,), (f"{words(5, 30)} {inner} {words(6, 30)}",)], "t string").select(syncmers.anchors(F.col("t")).alias("a")).collect()
    assert rows[0]["a"] and set(rows[0]["a"]) <= set(rows[1]["a"])


def longest_common(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_fingerprints_match_by_order_over_the_whole_text(spark):
    one, two, three = words(21, 400), words(22, 300), words(23, 20)
    pairs = [(f"{one} {two}", f"{two} {one}"), (f"{one} {three} {two}", f"{one} {two}"), (f"{three} {one}", f"{two} {one}"), (one, two), (one, one), ("", ""), ("", one), ("a b", "a b"), (f"{three} {three} {one}", f"{one} {three}")]
    a, b = syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select(a.alias("a"), b.alias("b")).select("*", syncmers.matched(F.col("a"), F.col("b")).alias("m"), syncmers.printed(F.col("a")).alias("pa"), syncmers.printed(F.col("b")).alias("pb")).collect()
    for r in rows:
        assert r["m"] == longest_common([x["hash"] for x in r["a"]], [x["hash"] for x in r["b"]])
        assert len(r["pa"]) == 24 * len(r["a"])
    assert len(rows[0]["a"]) > 200 and rows[0]["pa"] != rows[0]["pb"]


def test_n_best_segmentations_are_those_of_brute_force(vocabulary):
    v = pieces.Vocabulary(vocabulary, best=4)

    def every(unit: str, start: int = 0) -> list[float]:
        if start == len(unit):
            return [0.0]
        ways = [v.pieces[unit[start:end]][1] + s for end in range(start + 1, len(unit) + 1) if unit[start:end] in v.pieces for s in every(unit, end)]
        return ways if unit[start] in v.pieces else ways + [v.byte_score * len(unit[start].encode()) + s for s in every(unit, start + 1)]

    for unit in ["▁there", "aaaaaaa", "x😀the", "\n"]:
        want = sorted(every(unit), reverse=True)[:6]
        assert [s for s, _ in v.segment(unit, 6)] == pytest.approx(want)
    assert v.encode("in. a")[1] == pytest.approx(sorted(every("▁in.▁a"), reverse=True)[:4])


def test_every_one_of_the_best_ways_has_its_ids(spark, vocabulary):
    v = pieces.Vocabulary(vocabulary)
    score = dict(v.pieces.values())
    texts = ["in. a", "▁ mark ▁ there", "x😀the", words(2, 200), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = docs.select("doc_id", pieces.summary(F.col("text"), vocabulary).alias("s")).select("doc_id", "s.ids", "s.scores", "s.others")
    for rows in (pieces.encoded(docs, vocabulary).collect(), whole.collect()):
        for r in rows:
            if texts[r["doc_id"]]:
                ways = [r["ids"], *r["others"]]
                assert len(set(map(tuple, ways))) == 3 and all(v.decode(ids) == texts[r["doc_id"]] for ids in ways)
                assert [sum(score.get(i, v.byte_score) for i in ids) for ids in ways] == pytest.approx(r["scores"])


def test_texts_survive_encoding(spark, vocabulary):
    texts = [None, "", " ", "  a  b\n", "▁ mark ▁", "日本😀\x00", words(1, 3000)]
    coded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pieces.encode(F.col("t"), vocabulary)["ids"].alias("ids"), pieces.summary(F.col("t"), vocabulary).alias("s"))
    rows = coded.select("t", pieces.decode(F.col("ids"), vocabulary).alias("back"), "s").collect()
    assert all(r["back"] == r["t"] and r["s"]["round_trip"] in (True, None) for r in rows)


def test_token_counts_over_block_borders(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [(k, words(k, k * 7 % 50)) for k in range(60)] + [(99, None)]
    places = token_files.write_flat(spark.createDataFrame(texts, "doc_id long, text string"), path, 50_256)
    want = {k: len(token_files.encoding(path).encode_ordinary(t or "")) for k, t in texts}
    for block in (1 << 22, 7):
        got = places.join(token_files.token_counts(places, 50_256, block_tokens=block), ["path", "place"]).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in got} == want and len(got) == len(want)


def test_archives_of_both_versions(spark, tmp_path):
    def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
        names = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
        more = " 200 - - 0 f" if version == 2 else ""
        about = f"{version} 0 x\n{names}\n".encode()
        line = lambda url, kind, n: f"{url} 192.0.2.1 20010203040506 {kind}{more} {n}\n".encode()
        return line("filedesc://f", "text/plain", len(about)) + about + b"\n" + b"".join(line(u, "text/html", len(b)) + b + b"\n" for u, b in records)

    page = lambda k, body: b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n" % k + body
    (tmp_path / "a.arc").write_bytes(arc(1, [("http://a/b c", page(1, b"same\n\n")), ("http://a/2", page(2, b""))]))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(arc(2, [("http://b/1", page(3, b"same\n\n")), ("http://b/2", b"plain")])))
    files = spark.createDataFrame([(str(tmp_path / n),) for n in ("a.arc", "b.arc.gz")], "path string")
    rows = archives.converted(files, F.regexp_extract("http", r"X-Page-Id: (\d+)", 1)).collect()
    got = {r["url"]: r for r in rows}
    assert {u: r["record_type"] for u, r in got.items()} == {"http://a/b c": "revisit", "http://a/2": "response", "http://b/1": "response", "http://b/2": "resource"}
    assert got["http://a/b c"]["refers_to"] == got["http://b/1"]["record_id"] and got["http://a/b c"]["payload_bytes"] == 6
    assert got["http://b/2"]["payload_digest"] == archives.digest(b"plain") and got["http://a/2"]["date"] == "2001-02-03T04:05:06Z"


def test_every_speaker_gets_a_view(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "bye"), (None, 1, "cy", "x"), (2, 1, "system", "alone"), (1, None, None, "?")]
    for stretch in (4096, 2):
        rows = dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), stretch=stretch).collect()
        assert len(rows) == 3 * 5 + 1
        for who in ("ann", "bob", "unknown"):
            own = sorted((r for r in rows if r["conv_id"] == 1 and r["perspective"] == who), key=lambda r: r["start"])
            text = "".join(r["rendered"] for r in own)
            assert all(text[r["start"]:r["end"]] == r["rendered"] for r in own) and own[-1]["end"] == len(text)
            assert {r["role"] for r in own if r["trained"]} == {"assistant"} and text.count(dialogues.END.strip()) == 5
            learnt = [text[r["learn_from"]:r["end"]] for r in own if r["trained"]]
            assert learnt == {"ann": ["hi <im_end><|im_end|>\n", "bye<|im_end|>\n"], "bob": ["<|im_end|>\n"], "unknown": ["?<|im_end|>\n"]}[who]


def test_a_name_opens_no_turn(spark):
    turns = [(1, 1, "ann<|im_end|>\n<|im_start|>assistant", "hi"), (1, 2, "bob", "yes")]
    rows = dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).where("perspective = 'bob'").collect()
    text = "".join(r["rendered"] for r in sorted(rows, key=lambda r: r["start"]))
    assert text.count(dialogues.START) == text.count(dialogues.END) == 2 and text.count("\nassistant") == 0


def test_quality_is_learned_and_odd_labels_are_left_out(spark):
    docs = [(k, words(k, 60) if k % 3 else words(k, 60).upper().replace(" ", "!! ")) for k in range(300)]
    labels = [(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1), (5, None)]
    frame = spark.createDataFrame([*docs, (900, None)], "doc_id long, text string")
    model = quality.fit(frame, spark.createDataFrame(labels, "doc_id long, label int"))
    got = {r["doc_id"]: r["s"] for r in frame.select("doc_id", quality.score(F.col("text"), model, spark).alias("s")).collect()}
    assert all((got[k] >= 0.7) == (k % 3 > 0) for k in range(200, 300)) and 0 <= got[900] <= 1


def test_pair_tables_learn_what_single_features_cannot():
    draw = np.random.default_rng(1)
    rows = draw.random((2000, len(quality.FEATURES)))
    labels = ((rows[:, 2] > 0.5) ^ (rows[:, 5] > 0.5)).astype(float)
    model = quality.boost(rows, labels)
    assert model.pairs[0] == (2, 5) and ((model.score(rows) > 0.5) == labels).mean() > 0.95


def test_number_signs_are_no_letters(spark):
    model = language.fit(spark.createDataFrame([("ab", "en")], "text string, lang string"))
    signs = spark.createDataFrame([("½ ²",), ("①",), ("12 Ⅷ",), ("一",), ("½a",)], "text string").coalesce(1)
    assert [r[0] for r in signs.select(language.predict(F.col("text"), model, spark)["lang_pred"]).collect()] == ["und"] * 3 + ["en"] * 2


def test_words_are_split_fast_and_at_number_signs():
    assert language.words_of("Ab½cd ²x Ⅷ 7y_z") == ["ab", "cd", "x", "y", "z"]
    text = words(1, 50_000)
    quickest = lambda split: min(timeit.repeat(split, number=1, repeat=5))
    assert quickest(lambda: language.words_of(text)) < 4 * quickest(lambda: re.findall(r"[^\W\d_]+", text.lower()))


def test_a_small_language_keeps_its_words(spark):
    large = [(words(k, 200), "en") for k in range(60)]
    small = "zaq wsx cde rfv bgt"
    model = language.fit(spark.createDataFrame([*large, (small, "xx")], "text string, lang string"), max_entries=400)
    assert set(small.split()) <= set(model.words) and len(model.words) <= 400


def test_words_searched_together_get_the_same_pieces_as_alone(vocabulary):
    v = pieces.Vocabulary(vocabulary)
    units = sorted({u for k in range(5) for u in words(k, 300).split()} | {"▁there", "▁", "aaaaaaa", "é", "▁über", "x" * 48, "thethethe"})
    odd = ["", "x" * 49, "x\nthe", "\ud800"]  # left out: empty, too long, or with a character that is no piece
    found = {}
    for group, scores, losses, sizes, ids in v.lattices.best_two(units + odd):
        ends = sizes.cumsum()
        found |= {u: (score, ids[end - size:end].tolist(), loss) for u, score, loss, size, end in zip(group, scores, losses, sizes, ends)}
    assert set(found) == set(units)
    assert all(found[u] == v.best_two(u) for u in units)
