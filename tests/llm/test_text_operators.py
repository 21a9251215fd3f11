"""Operators that look at each text, and packing: brute force, round trips and held-out accuracy."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from propflow.llm import chat_format, decontamination, language_id, packing, personal_data, quality, queries, words

lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def test_word_index_is_read_in_small_pieces(spark):
    docs = spark.sql("""select id as doc_id, array_join(transform(sequence(1, 150000), i -> hex(xxhash64(id, i))), ' ') as text
                        from range(0, 16, 1, 1)""")
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in decontamination.build_index(docs).inputFiles()]
    sizes = [f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)]
    assert sum(sizes) > 26 << 20 and max(sizes) < 22 << 20


def test_contamination(spark, docs, rows):
    items = [(1, rows[30][1]), (2, "one two"), (3, None), (4, "..."), (5, rows[40][1]), (5, rows[41][1])]
    want = Counter()
    for r in rows:
        words, hit, found = words_of(r[1]), set(), set()
        for item, text in items:
            w = words_of(text)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if w else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == w[i:i + n]:
                        hit |= set(range(j, j + n))
                        found.add(str(item))
        want[r[0], len(words), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < len(rows)


def test_short_items_are_dropped_too(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "Q: What is the capital city of France today?"), (2, "the capital of France"), (3, "so, who wrote it? he"), (4, "yes no")],
                                 "doc_id int, text string")
    items = spark.createDataFrame([("a", "what is the capital city of france today"), ("b", "Who wrote it?"), ("c", "yes no")], "item_id string, text string")
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [2, 4]


def test_missing_and_repeated_ids_are_judged_by_text(spark):
    # Made up for the test: "w0 w1 ..." stands for a leaked passage.
    leak, clean = " ".join(f"w{i}" for i in range(12)), [" ".join(f"c{k}-{i}" for i in range(12)) for k in range(3)]
    rows = [(None, leak), (1, leak + " x"), (1, clean[0]), (None, clean[1]), (2, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, leak)], "item_id int, text string")
    assert {r.text for r in decontamination.drop_contaminated(docs, items).collect()} == set(clean)


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "x red fox runs home"), (2, "red the fox runs far home"), (3, "home runs fox"), (4, "red fox"), (5, "runs home")],
                                 "doc_id int, text string")
    items = spark.createDataFrame([("a", "Red fox runs home")], "item_id string, text string")
    index = decontamination.build_index(docs)
    ids = {(r.segment, i): d for r in index.collect() for i, d in enumerate(r.doc_ids)}
    found = {slop: {(ids[r.segment, r.row], r.exact) for r in decontamination.search(index, items, n=4, slop=slop).collect()} for slop in (0, 1, 2)}
    assert found == {0: {(1, True)}, 1: {(1, True)}, 2: {(1, True), (2, False)}}


def test_packing_is_whole_and_keeps_its_limits(docs, rows, no_docs):
    got = packing.pack_documents(docs, capacity=50, per_source=2, with_text=True).collect()
    assert Counter(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == r.n_words for r in got) == {True: len(got)}
    texts = defaultdict(str)
    for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.first_word)):
        texts[r.doc_id] += r.text or ""
    once = [r for r in rows if [x[0] for x in rows].count(r[0]) == 1]
    assert all(texts[r[0]] == (r[1] or "") for r in once)
    bins = defaultdict(list)
    for r in got:
        assert (r.bin_id is None) == (r.n_words == 0)
        bins[r.bin_id].append(r)
    source = {r[0]: r[2] for r in rows}
    for b, pieces in bins.items():
        if b is not None:
            assert sum(r.n_words for r in pieces) <= 50
            assert max(Counter(source[r.doc_id] for r in pieces if r.doc_id not in (None, 12)).values(), default=0) <= 2
    assert packing.pack_documents(no_docs).count() == 0


def test_near_duplicates_are_packed_apart(spark, tmp_path):
    # Made up for the test: copies with one changed word or other white space, one without an id.
    text = [f"w{i}" for i in range(60)]
    copies = [" ".join(text), "\n".join(text), " ".join(text[:-1] + ["other"]), "  ".join(text)]
    others = [(10 + i, " ".join(f"x{i}-{j}" for j in range(60)), "s") for i in range(4)]
    rows = [(i or None, t, f"s{i}") for i, t in enumerate(copies)] + others
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert len({r.bin_id for r in got if r.doc_id is None or r.doc_id < 10}) == len(copies)


def test_best_fit_skips_conflicts():
    # Piece 2 fits tightest beside piece 0, which is of its cluster, so it goes to piece 1.
    assert packing.best_fit([7, 6, 3], ["a", "b", "a"], ["s", "s", "s"], 10, 4) == [0, 1, 1]
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], ["s", "t", "s"], 10, 1) == [0, 1, 1]


def test_sources_are_mixed_by_their_share():
    rng = random.Random(3)
    lengths = [rng.randint(100, 700) for _ in range(3000)]
    most = lambda bins, sources, some: max(n for (_, s), n in Counter(zip(bins, sources)).items() if s in some)
    even = [i % 20 for i in range(3000)]
    assert most(packing.fit_mixed(lengths, range(3000), even, 4096), even, range(20)) == 2
    hot = ["hot" if i % 3 == 0 else i % 20 for i in range(3000)]
    bins = packing.fit_mixed(lengths, range(3000), hot, 4096)
    assert most(bins, hot, range(20)) == 2 and 3 <= most(bins, hot, ["hot"]) <= 8
    assert max(bins) < 1.06 * sum(lengths) / 4096
    alone = packing.fit_mixed(lengths, range(3000), ["s"] * 3000, 4096)
    assert max(alone) < 1.06 * sum(lengths) / 4096


def test_chat_round_trip(spark):
    # Turns made up for the test, with control strings, neighbours of one role, and nulls.
    turns = [(1, 2, "assistant", "</s>[INST] \\<|im_end|>\\\\ ok"), (1, 1, "user", "a\nb <|im_sep|>"), (1, 3, "assistant", "more"),
             (1, 4, None, None), (2, 1, "user", ""), (None, 1, "a<|im_end|>", "é[/INST]")]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    read = {r.conv_id: r for r in out.select("conv_id", "formatted", "loss_spans", chat_format.read_turns(out["formatted"]).alias("turns")).collect()}
    for key in (1, 2, None):
        assert [tuple(t) for t in read[key].turns] == [(t[2] or "", t[3] or "") for t in sorted((t for t in turns if t[0] == key), key=lambda t: t[1])]
    assert [read[1].formatted[s.start:s.end][-4:] for s in read[1].loss_spans] == ["\\ ok", "more"]
    assert read[1].formatted.count("<|im_start|>") == 3  # neighbours of one role are one block
    assert "</s>" not in read[1].formatted and "[INST]" not in read[1].formatted


def test_personal_data(docs, rows):
    # All numbers and addresses are made up for the test.
    spans = lambda text: [s[:3] for s in personal_data.find_spans(text)]
    assert spans("a@b@c.de_x@d.org") == [("email", 2, 8), ("email", 8, 16)]
    assert spans("1.2.3.4.5 300.1.1.1") == [("ip", 0, 7)]
    assert spans("4111 1111 1111 1111, 4111 1111 1111 1112") == [("card", 0, 19)]
    assert spans("é +49 (30) 123-456 ") == [("phone", 2, 18)]
    assert spans("GB82 WEST 1234 5698 7654 32") == [("iban", 0, 27)]
    assert spans("GB82 WEST 1234 5698 7654 33") == []
    assert spans("DE89 3704 0044 0532 0130 00 BIC: X") == [("iban", 0, 27)]
    assert spans("NO12 DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 A1") == [("iban", 5, 32), ("iban", 33, 60)]
    assert spans("call 030 1234567") == [("national_phone", 5, 16)] and spans("code 030 1234567") == []
    assert spans("9" * 200_000 + "a" * 200_000 + "@") == []
    assert personal_data.find_personal_data(docs).count() == len(rows)


def test_language_held_out(spark, no_docs):
    rng = random.Random(1)
    syllables = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "ung", "ö"]}
    texts = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12)), lang) for i in range(60) for lang in syllables]
    frame = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    model = language_id.train(frame.where("doc_id < 40"))
    asked = frame.where("doc_id >= 40").select("doc_id", "text").collect() + [(900, None), (901, ""), (902, "12 .!")]
    got = language_id.predict(spark.createDataFrame(asked, "doc_id int, text string"), model).collect()
    right = Counter((t[0], t[2]) for t in texts if t[0] >= 40)
    assert Counter((r.doc_id, r.lang_pred) for r in got if r.doc_id < 900) == right
    assert all(0 <= r.score <= 1 for r in got) and {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}
    # Deliberately corrupted: a character cut short, as files may hold it.
    broken = spark.createDataFrame([(1, b"\xe6\x97"), (2, asked[0][1].encode() + b"\xff\xc3"), (2, asked[0][1].encode())], "doc_id int, raw binary")
    broken = broken.selectExpr("doc_id", "cast(raw as string) text", "'a' lang", "1 score")
    assert [r.lang_pred for r in language_id.predict(broken, model).collect()] == ["und", got[0].lang_pred, got[0].lang_pred]
    assert language_id.train(broken).languages == ["a"]
    nothing = language_id.train(no_docs.selectExpr("text", "key lang"))
    assert {r.lang_pred for r in language_id.predict(frame, nothing).collect()} == {"und"}


def test_quality_held_out(spark, docs, rows, no_docs):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)) + "."
    bad = lambda: rng.choice([" ".join(["spam"] * 60), good().upper().replace(" ", "!! "), good().replace(" ", "%$ ")])
    texts = [(i, good() if i % 3 else bad()) for i in range(400)]
    frame = spark.createDataFrame(texts, "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id int, quality int")
    model = quality.train(frame, labels)
    got = {r.doc_id: r.score for r in quality.score(frame, model).collect()}
    assert sum((got[i] >= 0.3) == (i % 3 > 0) for i in range(300, 400)) >= 97
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert quality.score(docs, model).count() == len(rows)
    assert quality.score(docs, quality.train(no_docs, labels)).where("score between 0 and 1").count() == len(rows)


def test_best_fit_takes_the_tightest_sequence_that_can_hold_a_piece():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randrange(1, 40)
        lengths, clusters, sources = ([rng.randrange(*x) for _ in range(n)] for x in ((1, 30), (0, 8), (0, 3)))
        most, bins = rng.randrange(1, 4), []
        got = packing.best_fit(lengths, clusters, sources, 30, most)
        assert sorted(set(got)) == list(range(max(got) + 1))
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            room = [30 - sum(lengths[j] for j in b) for b in bins]
            fits = [r for r, b in zip(room, bins) if r >= lengths[i] and clusters[i] not in [clusters[j] for j in b]
                    and [sources[j] for j in b].count(sources[i]) < most]
            if got[i] == len(bins):
                assert not fits
                bins.append([])
            else:
                assert room[got[i]] == min(fits)
            bins[got[i]].append(i)


def test_hash_order_with_hashes_that_differ_in_low_bits():
    import numpy as np
    for values in ([], [5], [7, 5, 7, 6, 5, 1 << 63], [3 << 40, 1 << 40, 3 << 40, (3 << 40) + 1]):
        h = np.array(values, np.uint64)
        assert h[words.hash_order(h)].tolist() == sorted(values)
