"""Every corpus operator against a plain reference on small rows, odd ones included.

All texts, secrets and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import language_model
from fleetlake.llm.components import connected_components
from fleetlake.llm.decontamination import find_leaks, remove_leaks
from fleetlake.llm.fingerprints import changed_paragraphs, compare_with_next, fingerprint, likeness
from fleetlake.llm.language_model import score_texts
from fleetlake.llm.languages import identify_languages, train_languages
from fleetlake.llm.mixing import mix_sources, source_targets
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.repeats import remove_repeats
from fleetlake.llm.secrets import find_secrets, redact_secrets
from fleetlake.llm.token_counts import PieceCounter
from fleetlake.session import checkpoint_root
from fleetlake.sources.stage import Scratch

SCHEMA = "doc_id bigint, text string, source string, n_words string, row string"


def texts(n: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, a long one, and odd ones."""
    draw = random.Random(7)
    words = [draw.choice("aeiouélmnst") * draw.randint(1, 2) + draw.choice(["ra", "To", "x.", "née"]) for _ in range(80)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(n)]
    made += [made[0], made[1] + " more", made[2].replace("ra", "re", 1), " ".join(made), None, None, "", " \n ", "a", "ab" * 300, "!!!"]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_leaks_are_the_words_inside_benchmark_windows(spark, docs):
    source = texts()
    items = [(1, source[3][5:400]), (2, "a"), (3, None), (4, ""), (1, source[3][5:400]), (5, source[4])]
    found = by_id(find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for doc_id, text in enumerate(source):
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= {*range(i, i + n)}
                    ids.add(str(item_id))
        row = found[doc_id]
        assert row.n_words == len(own) and row.items == sorted(ids)
        assert {k for h in row.hits for k in range(h["first"], h["last"] + 1)} == hit
    kept = by_id(remove_leaks(find_leaks(docs, spark.createDataFrame(items[-1:], "item_id bigint, text string"))))
    assert kept[4].text.strip(".") == "" and kept[5].text == source[5]


def test_near_duplicates_match_all_pairs(docs):
    source = texts()

    def simhash(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = [simhash(text) for text in source], [*range(len(source))]
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates(docs))
    assert {i: (found[i].simhash % 2**64, found[i].component_id) for i in found} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("ash", "birch", "cedar"))
    rows = [(None, one), (None, two), (5, three), (5, three), (7, one + " "), (5, "unlike all others")]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((row.text.strip(), row.doc_id) for row in kept) == [(one, 7), (two, None), (three, 5), ("unlike all others", 5)]
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert {row.text for row in mixed} == {text for _, text in rows}


def test_stages_keep_columns_named_like_those_of_operators(spark, tmp_path):
    names = ["score", "ambiguous", "hits", "items", "n_words", "secrets", "copies", "row", "document"]
    text = "plain words of a document that nobody has written before"
    docs = spark.createDataFrame([(1, text, "en", "web", len(text), *names)], "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{name} string" for name in names))
    spark.createDataFrame([(1, "something else")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, apply in corpus_pipeline.STAGES:
        (row,) = apply(spark, docs, str(tmp_path)).collect()
        assert [row[name] for name in docs.columns] == list(docs.first())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 130)} == {100} and found[201] == 200


def test_repeats_match_a_count_of_all_windows(docs):
    data = [(text or "").encode() for text in texts()]
    seen = Counter(text[i : i + 50] for text in data for i in range(len(text) - 49))
    found = by_id(remove_repeats(docs, min_bytes=50))
    for doc_id, text in enumerate(data):
        gone = {k for i in range(len(text) - 49) if seen[text[i : i + 50]] > 1 for k in range(i, i + 50)}
        rest = bytes(byte for i, byte in enumerate(text) if i not in gone)
        assert found[doc_id].kept_sha256 == hashlib.sha256(rest).hexdigest()


def test_scores_add_up_and_beat_single_words_on_known_text(docs):
    found = by_id(score_texts(docs, F.col("doc_id") % 4 != 1))
    source = [[*(text or "").encode().lower().split(), None] for text in texts()]
    counts = Counter(word for i, words in enumerate(source) if i % 4 != 1 for word in words)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in enumerate(source):
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (kinds + 1))) for word in words)
        assert found[i].base_score == pytest.approx(base) and found[i].n_tokens == len(words)
        assert found[i].n_known == sum(counts[word] > 0 for word in words) and found[i].train_tokens == total
    assert found[63].score > found[63].base_score


def test_rare_runs_of_words_count_in_a_large_corpus(spark):
    rows = [(i, "the cat sat on a mat " * 5000) for i in range(12)] + [(i, "quiet amber lantern") for i in range(12, 15)]
    found = by_id(score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") != 14))
    assert found[14].n_known == 4 and found[14].score > found[14].base_score + 5


def test_scores_do_not_depend_on_which_weights_travel_to_the_tasks(docs, monkeypatch):
    before = by_id(score_texts(docs, F.col("doc_id") % 4 != 1))
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.01)
    after = by_id(score_texts(docs, F.col("doc_id") % 4 != 1))
    assert {i: (row.n_known, pytest.approx(row.base_score), pytest.approx(row.score)) for i, row in before.items()} == {
        i: (row.n_known, row.base_score, row.score) for i, row in after.items()
    }


def test_scoring_leaves_only_the_scores_on_disk(docs):
    spark = docs.sparkSession
    root = Path(checkpoint_root(spark), "fleetlake")
    before = set(root.glob("*"))
    assert score_texts(docs, F.col("doc_id") % 4 != 1).count() == docs.count()
    assert {path.name.rsplit("-", 1)[0] for path in set(root.glob("*")) - before} == {"scores"}
    assert spark.conf.get(Scratch.CLEANUP) == "false"


def test_languages_are_told_apart_on_texts_not_seen(spark):
    draw, parts = random.Random(3), {"en": ["the", "th", "ing", "ow"], "de": ["ich", "sch", "ung", "ü"], "fr": ["eau", "qu", "é", "oi"]}
    rows = [(i, "".join(draw.choice([*parts[lang], " "]) for _ in range(60)), lang) for i, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_languages(docs.where("doc_id % 2 = 0"))
    found = identify_languages(docs.where("doc_id % 2 = 1"), model)
    assert found.where("lang = lang_pred").count() == 60
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é")], "doc_id bigint, text string")
    assert [row.lang_pred == "und" for row in identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_a_language_of_few_texts_with_many_copies_is_learnt(spark):
    rows = [("hola que tal amigo", "es")] * 300 + [(f"the thing number {i} is there", "en") for i in range(300)]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"), training_docs=5)
    assert model.languages == ["en", "es"]


def test_targets_stop_at_the_most_a_source_can_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100), ("c", 0)], "source string, source_size bigint")
    found = {row.source: row.target for row in source_targets(sizes).collect()}
    assert found["c"] == 0 and found[None] == pytest.approx(300) and found["b"] + found["a"] == pytest.approx(810)
    assert found["a"] == 30


def test_mixes_come_near_their_targets_and_repeat(spark):
    draw = random.Random(5)
    docs = spark.createDataFrame([(i, f"s{i % 4}", draw.randint(0, 90)) for i in range(4000)], "doc_id bigint, source string, n bigint")
    first = {row.doc_id: row for row in mix_sources(docs, F.col("n")).collect()}
    again = {row.doc_id: row.copies for row in mix_sources(docs.repartition(5), F.col("n")).collect()}
    assert {i: row.copies for i, row in first.items()} == again and max(again.values()) <= 3
    for source in range(4):
        own = [row for row in first.values() if row.source == f"s{source}"]
        assert sum(row.copies * row.size for row in own) == pytest.approx(own[0].target, abs=2)


def test_secrets_stand_alone_or_with_their_complement(spark):
    rows = [
        (1, "é password = 'abcdefghijkl' x"), (2, "token: password: longvalue12345"), (3, "id AKIAABCDEFGHIJKLMN secret=abc"),
        (4, "secret=abc"), (5, None), (6, "https://db.example/x"), (7, "0123456789abcdef0 AKIA123"),
    ]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"))
    kinds = {row.doc_id: [(s.kind, s.start, s.end) for s in row.secrets] for row in found.collect()}
    assert kinds[1] == [("assign", 2, 26)]
    assert kinds[3] == [("access", 3, 21), ("short", 22, 32)] and kinds[7] == [("hex", 0, 17)]
    assert kinds[2] == kinds[4] == kinds[5] == kinds[6] == []
    assert by_id(redact_secrets(found))[3].text == "id [secret] [secret]"


def test_strong_secrets_and_masks_match_plain_patterns(spark):
    draw = random.Random(6)
    parts = ["password=", "api_key: '", "Token = ", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "deadbeef", "é ", " ", "\n", "plain words "]
    source = ["".join(draw.choices(parts, k=k)) for k in (0, 1, 5, 20, 80, 99, 100, 101, 400, 3000)]
    found = find_secrets(spark.createDataFrame(list(enumerate(source)), "doc_id bigint, text string"))
    masked = by_id(redact_secrets(found))
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for doc_id, spans in found.select("doc_id", "secrets").collect():
        text = source[doc_id]
        plain = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, s.rank, s.end) for s in spans if s.rank < 3] == sorted(plain)
        pieces, at = [], 0
        for span in spans:
            if span.start >= at:
                pieces += [text[at : span.start], "[secret]"]
            at = max(at, span.end)
        assert masked[doc_id].text == "".join(pieces) + text[at:]


def test_branches_compare_like_whole_lists_of_pieces():
    draw = random.Random(11)
    lines = ["", "", "a", "One. Two! Three?", "x" * 100, *(" ".join(draw.choices("abcdef", k=30)) for _ in range(40))]
    made = ["\n".join(draw.choices(lines, k=draw.randint(1, 60))) for _ in range(60)] + ["", "\n", "\n\n"]
    made += [text.replace("a b", "a c", 1) for text in made[:20]] + [text + "\nmore" for text in made[:20]]

    def pieces(text):
        return Counter(piece for line in text.split("\n") for piece in re.findall(r"[^.!?]{0,31}[.!?]+\s*|[^.!?]{1,32}", line))

    for a in made:
        for b in draw.sample(made, 10) + [a + " ", a]:
            one, two = fingerprint(a), fingerprint(b)
            assert (one == two) == (a == b) == (one[:32] == two[:32])
            size, changed = (pieces(a) + pieces(b)).total(), changed_paragraphs(one, two)
            best = 2 * (pieces(a) & pieces(b)).total() / size if size else 0
            # Pieces of equal paragraphs are never matched elsewhere, so the order of matching can cost a few.
            assert a == b or 0 <= best - likeness(one, two) < 0.1 and likeness(one, two) == likeness(two, one)
            missing = Counter(a.split("\n")) - Counter(b.split("\n"))
            assert Counter(a.split("\n")[i] for i in changed) == missing or set(missing) <= {a.split("\n")[i] for i in changed}


def test_fingerprints_tell_equality_and_locate_edits():
    text = "First line. It goes on.\nSecond line here.\n\nThird line, the last."
    edited = text.replace("Second", "Other")
    a, b = fingerprint(text), fingerprint(edited)
    assert likeness(a, fingerprint(text)) == 1 and changed_paragraphs(a, b) == [1]
    assert 0.5 < likeness(a, b) < 1 and likeness(a, fingerprint("")) == 0 == likeness(fingerprint("x"), fingerprint("y"))


def test_next_documents_follow_across_blocks(docs):
    def compare(pairs):
        for doc_id, text, following in pairs:
            yield doc_id, text, following

    source = [text or "" for text in texts()]
    found = by_id(compare_with_next(docs, "doc_id bigint, text string, following string", compare, blocks=9))
    assert {i: (row.text, row.following) for i, row in found.items()} == {i: (text, source[i - 1]) for i, text in enumerate(source)}


def test_spliced_counts_equal_those_of_whole_texts():
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = pre_tokenizers.ByteLevel.alphabet()
    vocabulary = {x: i for i, x in enumerate([*sorted(letters), "Ġt", "ra", "aa", "To"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("Ġ", "t"), ("r", "a"), ("a", "a"), ("T", "o")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    source = [text or "" for text in texts()] + ["a" * 500, "a  b \n c\t\td", "  a", "a ", " "]
    counter = PieceCounter(tokenizer, chunk=40, overlap=4)
    assert counter.count(source) == [len(tokenizer.encode(text).ids) for text in source]


def test_sources_with_one_huge_document_reach_their_targets(spark):
    draw = random.Random(4)
    sizes = [(f"s{n}", size) for n in range(12) for size in [draw.randint(1500, 4000), *(draw.randint(20, 200) for _ in range(12))]]
    sizes += [("t", draw.randint(1, 400)) for _ in range(1200)]
    docs = spark.createDataFrame([(i, source, size) for i, (source, size) in enumerate(sizes)], "doc_id bigint, source string, words int")
    taken = mix_sources(docs, F.col("words")).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"))
    for row in taken.collect():
        assert abs(row.taken - row.target) <= max(0.01 * row.target, 20) and row.most <= 3
