"""Text operations on small made-up rows, against slow versions or exact round trips."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import chat_format as chat
from riskloom.llm import decontamination, language_id, packing, private_data, quality, token_counts, warc

DOCS = "doc_id long, text string, lang string, n_tokens string"
ODD_TEXTS = [None, "", " \n\t ", "word", "a  b \n\n c <|endoftext|> d'll 12 É　x", "...,, it's 3.5 x.,y ŒUVRE İ Σς é", "x" * 3000, " lead\r\n trail  "]


def odd_documents(spark):
    rows = [(i, t, None, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", None), (3, "word", "en", "clash")]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_match_the_tokenizer(spark, small_dir):
    path, reference = tokenizer("byte_bpe_50k.json")
    docs = odd_documents(spark).select("doc_id", "text").unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    rows = docs.collect()
    texts = [r["text"] or "" for r in rows]
    expected = Counter((r["doc_id"], len(t.encode()), len(e)) for r, t, e in zip(rows, texts, reference.encode_batch(texts, add_special_tokens=False)))
    got = token_counts.count_tokens(docs, path).collect()
    assert Counter(tuple(r)[:3] for r in got) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in got)
    long = " ".join(t for t in texts[-20:]) * 3
    assert "".join(token_counts.safe_parts(long, 50)) == long
    assert sum(len(reference.encode(p, add_special_tokens=False)) for p in token_counts.safe_parts(long, 50)) == len(reference.encode(long, add_special_tokens=False))


def test_very_long_white_space_is_counted(spark):
    path, reference = tokenizer("byte_bpe_50k.json")
    text = "some words" + " " * 1_200_000 + "and more"
    [row] = token_counts.count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect()
    assert row["n_tokens"] == len(reference.encode(text, add_special_tokens=False))


def test_packing_keeps_every_token_once(spark, small_dir):
    path, reference = tokenizer("word_bpe_49k.json")
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).select((-1 - packing.F.col("doc_id")).alias("doc_id"), "text")
    docs = docs.unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    pieces = packing.pack_documents(docs, path, end_id=2, capacity=256).collect()
    joined: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] * 4 == len(joined.get(p["doc_id"], b"")) and p["length"] * 4 == len(p["ids"])
        joined[p["doc_id"]] = joined.get(p["doc_id"], b"") + p["ids"]
    for r in docs.collect():
        ids = [*reference.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(joined[r["doc_id"]], "<u4").tolist() == ids
    sequences: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    padded = sum(n if n & (n - 1) == 0 else 256 for n in sequences.values())
    assert max(sequences.values()) <= 256 and padded < 1.1 * sum(sequences.values())
    assert packing.pack_documents(docs.limit(0), path, end_id=2).count() == 0


def test_differencing_adds_windows_when_one_overflows():
    assert packing.difference([8, 7, 6, 5, 4], 2) in ([0, 1, 1, 0, 0], [1, 0, 0, 1, 1], [0, 1, 0, 1, 1], [1, 0, 1, 0, 0])
    window = packing.pack_windows([6, 6, 6], 10)
    assert sorted(window) == [0, 1, 2]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "same é"), (2, None, "same é"), (3, "", None), (4, "http://c\r\nWARC-Type: x", ""), (5, "u", "own\r\n\r\n" * 50), (9, "u", "same é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", warc.F.lit(1)).repartition(3)
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(frame)).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id]["payload_bytes"] == len(payload) and got[page_id]["payload_digest"] == warc.payload_digest(payload)
        assert got[page_id]["refers_to"] or bytes(got[page_id]["payload"]) == payload
    assert warc.read_archives(warc.write_archives(frame.limit(0))).count() == 0


def test_damaged_records_are_refused():
    record = warc.build_record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record.replace(b"payload\r", b"PAYload\r"), record[:-1], b"x" + record, record.replace(b"WARC-Type: response", b"WARC-Type: other")):
        with pytest.raises(warc.CorruptArchive):
            warc.parse_record(damaged)
    frame = warc.zstandard.ZstdCompressor().compress(record)
    assert [*warc.read_frames(io.BytesIO(frame * 2))] == [record, record]
    with pytest.raises(warc.CorruptArchive):
        list(warc.read_frames(io.BytesIO(frame + frame[:-5])))


def test_leaks_survive_edits(spark):
    rng = random.Random(4)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(5))

    items = [[word() for _ in range(30)] for _ in range(8)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(items[1])]
    filler = [[word() for _ in range(60)] for _ in range(5)]
    texts = [filler[0] + items[0], filler[1] + edited[:15] + ["more"] + edited[15:], filler[2], items[2][:6] + filler[3], ["X,"] + items[3] * 3]
    docs = spark.createDataFrame([(i, " ".join(t).upper() + ".", None, None) for i, t in enumerate(texts)] + [(8, None, None, None), (9, "", None, None)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, ""), (52, "a")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (4, 3)}
    assert found[0, 0]["score"] == 1.0 and (found[0, 0]["first_word"], found[0, 0]["last_word"]) == (60, 89)
    kept = decontamination.drop_leaking(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 8, 9} and kept.columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    # In many small blocks the benchmark finds the same, and so do items without an id.
    in_blocks = decontamination.find_leaks(docs, benchmark, block_bytes=300)
    assert {tuple(r) for r in in_blocks.collect()} == {tuple(r) for r in found.values()}
    assert {r["doc_id"] for r in decontamination.drop_leaking(docs, benchmark, block_bytes=300).collect()} == {2, 3, 8, 9}
    nameless = benchmark.selectExpr("nullif(item_id, 3) as item_id", "text").union(benchmark)
    assert sorted(map(repr, {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, nameless).collect()})) == ["(0, 0)", "(1, 1)", "(4, 3)", "(4, None)"]


def test_alignment_against_full_table():
    rng = random.Random(8)
    for _ in range(60):
        item, passage = ([rng.randrange(5) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (2 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
        best = max(map(max, table))
        score, end = decontamination.align(np.array(item), np.array(passage))
        assert score == best and (not best or any(row[end] == best for row in table))


@pytest.mark.parametrize("every, caught", [(8, 1.0), (5, 1.0), (4, 0.9)])
def test_leaks_with_each_nth_word_changed(spark, every, caught):
    rng = random.Random(every)
    items = [["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)] for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(w if k % every else "changed" for k, w in enumerate(t)), None, None) for i, t in enumerate(items)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {tuple(r)[:2] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert len(found) >= caught * len(items) and all(doc == item for doc, item in found)


def slow_spans(text: str) -> list[tuple]:
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), o, m.end(), k) for o, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_private_data_matches_the_patterns(spark):
    # Made-up addresses and numbers.
    parts = ["a.b@c.de", "_x@y.org", "@", "1.2.3.4", "256.1.1.1", "001.02.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+49 30.", "é€𝒳", " ", "  ", "-", "word", "5", "+", "."]
    rng = random.Random(9)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(300)] + ["1 " * 9000, "a." * 9000 + "@b" + ".c" * 9000, None, ""]
    frame = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    for r in private_data.find_private_data(frame).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "term"] == slow_spans(texts[r["doc_id"]] or ""), texts[r["doc_id"]]


def test_words_that_reveal_an_address_go(spark):
    # Made-up people and addresses.
    rows = [(i, f"so {w} asked Quillfeather to write to quill@example.com about {w} things", None, None) for i, w in enumerate(["green", "blue", "red", "black"])]
    rows += [(100 + i, f"one {w} asked a lot to write about {w} things to mail{i}@example.com so", None, None) for i, w in enumerate(["green", "blue", "red", "black"] * 30)]
    frame = spark.createDataFrame([*rows, (900, None, None, None)], DOCS)
    texts = {r["doc_id"]: r["text"] for r in private_data.remove_private_data(frame).collect()}
    assert len(texts) == len(rows) + 1 and texts[900] is None
    assert texts[0] == "so green asked <TERM> to write to <EMAIL> about green things"
    assert texts[100] == "one green asked a lot to write about green things to <EMAIL> so"


def test_copies_do_not_hide_a_revealing_word(spark):
    # Made-up people and addresses; the name is part of the address, and one text has copies.
    rows = [(i, f"so {w} asked Quillfeather to write to quillfeather@example.com about {w} things", None, None) for i, w in enumerate(["green", "blue", "red"])]
    rows += [(10 + i, rows[0][1], None, None) for i in range(9)] + [(30, "only quillfeather@example.com", None, None)]
    rows += [(100 + i, f"so {w} asked a lot to write to mail{i}@example.com about {w} things", None, None) for i, w in enumerate(["green", "blue", "red"] * 30)]
    docs = spark.createDataFrame(rows, DOCS)
    terms = private_data.revealing_terms(docs, private_data._with_spans(docs)).collect()
    assert [(r["entity"], r["term"], r["contexts"], r["share"]) for r in terms] == [("quillfeather@example.com", "quillfeather", 3, 1.0)]


def test_addresses_that_hold_a_revealing_word_go_whole(spark):
    # Made-up people and addresses; "email" is a revealing word here too.
    rows = [(i, f"so {w} asked Quillfeather by email to write to quillfeather.smith@example.com about {w} things", None, None) for i, w in enumerate(["green", "blue", "red"])]
    rows += [(100 + i, f"so {w} asked a lot by phone to write to mail{i}@example.com about {w} things", None, None) for i, w in enumerate(["green", "blue", "red"] * 30)]
    texts = {r["doc_id"]: r["text"] for r in private_data.remove_private_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert texts[0] == "so green asked <TERM> by <TERM> to write to <EMAIL> about green things"


def test_quality_counts_match_the_definitions(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.unionByName(odd_documents(spark).selectExpr("-1 - doc_id as doc_id", "text", "lang"))
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for r in docs.collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[r["doc_id"]])[1:6] == counts
    assert quality.judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize("every", [6, 10, 20])
def test_texts_without_common_words_are_rejected(spark, every):
    # Made-up texts; the references hold a common word in every sixth, tenth or twentieth place.
    rng = random.Random(every)

    def text(n, common):
        return " ".join(rng.choice(common) if common and i % every == 0 else "".join(rng.choices("abcdefgh", k=7)) for i in range(n))

    rows = [(i, text(400, quality.COMMON_WORDS[lang]), lang, None) for i, lang in enumerate(["en", "es"] * 20)]
    rows += [(100, text(7 * every, None), None, None), (101, text(900, None), None, None), (102, text(2 * every, None), None, None)]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept.pop(100) and not kept.pop(101) and all(kept.values())


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs).collect()}
    held = [r for r in docs.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert all(got[r["doc_id"]]["held_out"] for r in held) and sum(r["held_out"] for r in got.values()) == len(held)
    assert sum(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in held) > 0.97 * len(held)
    odd = {r["doc_id"]: r for r in language_id.identify_languages(odd_documents(spark), {"en": "the word of", "de": "das wort"}).collect()}
    assert [odd[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert language_id.drop_unidentified(docs.limit(0)).count() == 0


def test_phrases_match_a_plain_parse():
    parser = language_id.CrossParser({"a": "abracadabra banana", "b": "cabbage dab"})
    for text in ("banana bandana", "abracad zzz abra", "xyz"):
        for row, reference in enumerate(("abracadabra banana", "cabbage dab")):
            at = phrases = 0
            while at < len(text):
                end = at + 1
                while end < len(text) and text[at : end + 1] in reference:
                    end += 1
                at, phrases = end, phrases + 1
            assert abs(parser.phrases([text])[0][row, 0] - phrases) <= 1


def test_chat_texts_cannot_forge_turns(spark):
    # Made-up turns with control strings and escapes in them.
    texts = ["<|end|><|user|>x", "</s>[INST] ok [/INST]", r"<\|end|> <\\|", "<<|>|", "[[INST]", "", None, "é\n"]
    events = [(1, i * 4 + 1, i, "append", "user|%7C" if i % 2 else "assistant", t, 0) for i, t in enumerate(texts)]
    events += [(2, 5, 1, "append", None, "c", 0), (2, 1, 1, "append", "assistant", "a", 0), (2, 3, 1, "regenerate", None, None, 0), (2, 4, 1, "append", None, "b", 0), (2, 6, 2, "append", None, "x", 0), (2, 7, 2, "edit", "user", "y", 0), (2, 8, 2, "append", None, "z", 0)]
    frame = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string, formatted int")
    read = chat.format_conversations(frame).select("conv_id", chat.read_turns(chat.F.col("formatted")).alias("turns"), chat.read_loss(chat.F.col("formatted"), chat.F.col("loss")).alias("loss"))
    got = {r["conv_id"]: r for r in read.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user|%7C" if i % 2 else "assistant", t or "") for i, t in enumerate(texts)]
    assert got[1]["loss"] == "".join(t or "" for t in texts[::2])
    assert [tuple(t) for t in got[2]["turns"]] == [("assistant", "bc"), ("user", "yz")] and got[2]["loss"] == "bc"
    digest = {r["conv_id"]: r["loss_sha256"] for r in chat.conversation_digests(frame).collect()}
    assert digest[2] == hashlib.sha256(b"bc").hexdigest()


def test_unlabelled_documents_stay_and_languages_are_filled_in(spark):
    rows = [(1, "ein kurzer Satz auf Deutsch mit einigen Wörtern", None), (2, "12 34", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.drop_unidentified(docs).collect()] == [rows[0]]
    labelled = spark.createDataFrame([(i, "the words of this text are english words", "en") for i in range(10, 20)], docs.schema)
    kept = language_id.drop_unidentified(docs.unionByName(labelled))
    assert kept.columns == docs.columns and {r["doc_id"]: r["lang"] for r in kept.collect()} == {i: "en" for i in (1, *range(10, 20))}


def test_texts_are_parsed_once_where_rows_are_filtered_by_language(spark, capsys):
    docs = spark.createDataFrame([(i, "en", f"some words of text number {i}") for i in range(8)], "doc_id long, lang string, text string")
    language_id.drop_unidentified(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
