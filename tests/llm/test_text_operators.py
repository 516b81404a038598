"""Text operators against brute-force versions, exact round trips and odd rows (made up here)."""

import numpy as np
import pytest

pytest.importorskip("occurlab.llm")

from occurlab.llm import mixing, packing, quality_rules, repeated_passages, simhash, vector_search
from occurlab.llm.page_blocks import page_blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string"
PROSE = ("The river rose slowly through the night and by morning it had covered the lower field, where "
         "three horses stood on the last dry ridge and waited for someone to open the northern gate. "
         "Nobody came until noon, when the miller's son rowed across with a lantern and a coil of rope. ")


def documents(spark, texts):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = " ".join(f"word{i} common" for i in range(30_000))
    return documents(spark, [None, "", " \n ", PROSE, PROSE, "a", "ab " * 4, long_text, "Es war! " + PROSE])


def test_bit_sliced_pairs_equal_popcounts():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64) for _ in range(4)]
    prints = np.unique(np.concatenate([base, *(base ^ a ^ b for a, b in zip(flips, flips[1:]))]))
    rng.shuffle(prints)
    ends = np.where(np.arange(len(prints)) < 70, 70, len(prints))
    for radius in (0, 1, 2, 3, 5):
        found = {(int(a), int(b)) for pair in simhash.close_pairs(prints, ends, radius) for a, b in zip(*pair)}
        assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, int(ends[i]))
                         if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert {rows[i].component_id for i in (0, 1, 2)} == {0}
    assert rows[0].fingerprint == "0" * 16
    assert rows[4].component_id == 3 and rows[7].component_id == 7
    kept = simhash.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert 4 not in {r.doc_id for r in kept.collect()}


def test_repeated_words_match_a_plain_count():
    rng = np.random.default_rng(1)
    for size in (0, 2, 3, 4, 40, 200):
        words = [b"%d" % k for k in rng.integers(0, 6, size)]
        windows = [tuple(words[i:i + 3]) for i in range(size - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_quality_rules_keep_prose_and_drop_junk_lines(odd_documents, spark):
    menu = "Home | News | Sport | Weather | Contact | Help\n"
    docs = documents(spark, [menu + PROSE, None, menu * 20])
    kept = quality_rules.keep_clean_documents(docs).collect()
    assert [r.doc_id for r in kept] == [0] and "|" not in kept[0].text and kept[0].verdict == "x"
    assert quality_rules.judge_documents(odd_documents, verdict="v").count() == 9


def test_lines_about_cookies_and_copyright_are_not_notices():
    def rule(line):
        return quality_rules.failing_rule(line, quality_rules.split_words(line), quality_rules.RuleLimits())

    for line in ("Let the cookies cool on a rack.", "We use cookies to make the crust.", "Copyright lasts for seventy years.",
                 "She found the catalog in a drawer.", "A dialog in two acts.", "The film was released under a new title.",
                 "• Brown sugar", "• Two eggs", "> so it goes"):
        assert rule(line) is None, line
    for line in ("We use cookies to improve your visit.", "Copyright (c) 2020 Example Press", "© 2020 Example Press",
                 "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
                 "Released under the MIT License.", "All rights reserved.", "Please log in to continue."):
        assert rule(line) == "boilerplate", line
    assert rule("• Home • News • Sport") == "navigation"


def test_packing_round_trip_and_bound(odd_documents):
    rows = packing.pack_documents(odd_documents).toPandas()
    assert set(rows["doc_id"]) == set(range(9))
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= packing.LENGTH
    assert rows["sequence_id"].nunique() >= packing.lower_bound(rows["length"].to_numpy())


def test_packed_sequences_keep_the_mixed_order(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "if(id < 1600, 'a', 'b') as source")
    mixed = mixing.in_mixed_order(docs, {"a": 4, "b": 1})
    pieces = mixed.selectExpr("doc_id", "position", "0 as piece", "300L + doc_id * 7919 % 400 as length")
    rows = packing.pack_pieces(pieces, group_pieces=200).toPandas()
    assert sorted(rows["doc_id"]) == list(range(2000)) and "position" not in rows
    place = mixed.toPandas().set_index("doc_id")["position"]
    first = rows[rows["offset"] == 0].sort_values("sequence_id")
    assert first["sequence_id"].is_unique and place[first["doc_id"]].is_monotonic_increasing
    assert rows.groupby("sequence_id")["length"].sum().max() <= packing.LENGTH
    spread = rows.assign(place=place[rows["doc_id"]].to_numpy()).groupby("sequence_id")["place"].agg(np.ptp)
    assert (spread <= 200).mean() > 0.9  # the rest were exchanged between groups
    in_order = rows.sort_values(["sequence_id", "offset"])["doc_id"].to_numpy() < 1600
    assert all(abs(part.mean() - 0.8) < 0.1 for part in np.array_split(in_order, 8))


def test_word_encoder_equals_the_tokenizer():
    import os

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.WordEncoder(packing.read_ranks())
    for text in (PROSE, "a   b\n\n\n c \t\n d", " lead", "trail ", "\n", "x 　y \x1c z", "don't\r\n", "",
                 "one\ntwo three", "<|endoftext|> a"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(
            text, add_special_tokens=False).ids


def test_repeats_keep_the_first_occurrence(spark):
    own = "Something else entirely begins this page, "
    docs = documents(spark, [PROSE, own + PROSE + "and ends it.", None, "Short. Short."])
    texts = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert texts[0] == PROSE and texts[2] is None and texts[3] == "Short. Short."
    assert texts[1].startswith(own.strip()) and "three horses" not in texts[1]


def test_repeats_without_punctuation_and_whole_lines_go(spark):
    rng = np.random.default_rng(3)

    def words(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 10 ** 6, n))

    passage, line = words(60), "Posted by the editors, all rights kept."
    docs = documents(spark, [f"{words(40)} {passage} {words(40)}", f"{words(90)} {passage} {words(7)}",
                             f"{words(9)}\n{line}\n{words(5)}", f"{line}\n{words(30)}", "Short one.\nx", "Short one.\ny"])
    texts = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    left = [sum(w in texts[i].split() for w in passage.split()) for i in (0, 1)]
    assert left[0] == 60 and left[1] < 30
    assert line in texts[2] and line not in texts[3] and len(texts[3].split()) == 30
    assert texts[5] == "Short one.\ny"


def test_cutting_texts_takes_linear_time():
    import time

    start = time.time()
    for run in (" ", "\n", " \n", "a ", ". ", "A", "A "):
        repeated_passages.units("x" + run * (1_000_000 // len(run)) + "y")
    assert time.time() - start < 20


def test_packing_needs_as_few_sequences_as_possible():
    def fewest(sizes, rooms, most):
        if not sizes:
            return len(rooms)
        best = most
        for i, room in enumerate(rooms):
            if room >= sizes[0] and room not in rooms[:i]:
                best = min(best, fewest(sizes[1:], [*rooms[:i], room - sizes[0], *rooms[i + 1:]], best))
        if len(rooms) + 1 < best:
            best = min(best, fewest(sizes[1:], [*rooms, 20 - sizes[0]], best))
        return best

    rng = np.random.default_rng(0)
    gaps = []
    for _ in range(60):
        sizes = np.sort(rng.integers(1, 20, 9))[::-1]
        best = fewest(sizes.tolist(), [], 10)
        count = packing.best_fit(sizes, 20)[2]
        assert packing.lower_bound(sizes, 20) <= best <= count
        gaps.append(count - best)
    assert max(gaps) <= 1 and np.mean(gaps) < 0.1


def test_sources_stay_within_a_block_of_their_share(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 10 < 7, 'a', if(id % 10 < 9, 'b', null)) as source")
    parts = {"a": 3, "b": 2, None: 2}
    rows = mixing.mix_order(docs, parts, block_docs=4).toPandas()
    assert len(rows) == 3000 and rows["position"].is_unique
    blocks = rows.drop_duplicates("block").sort_values("block")["source"].fillna("-").to_numpy()
    full = 7 * (75 // 2)  # until the smallest source runs out
    for source, share in (("a", 3), ("b", 2), ("-", 2)):
        assert np.abs(np.cumsum(blocks[:full] == source) - np.arange(1, full + 1) * share / 7).max() < 1
    assert mixing.mix_order(docs.limit(0)).count() == 0


def largest_gap(rows, weights):
    """How far any source is from its share after any block, in blocks. Sources advance by their weights
    until they run out."""
    blocks = rows.drop_duplicates("block").sort_values("block")["source"].to_numpy()
    names, sizes = np.unique(blocks, return_counts=True)
    rate = np.array([weights[n] for n in names], float)
    times = np.unique(np.concatenate([np.linspace(0, (sizes / rate).max(), 200_000), sizes / rate]))
    filled = sum(np.minimum(r * times, n) for r, n in zip(rate, sizes))
    at = np.interp(np.arange(1, len(blocks) + 1), filled, times)
    return max(np.abs(np.cumsum(blocks == name) - np.minimum(r * at, n)).max()
               for name, r, n in zip(names, rate, sizes))


def test_four_hundred_sources_stay_within_a_block_of_their_share(spark):
    docs = spark.range(6400).selectExpr("id as doc_id", "if(id < 3200, 0, 1 + id % 400) as source")
    weights = {0: 400} | {i: 1 for i in range(1, 401)}
    rows = mixing.mix_order(docs, {0: 400}, block_docs=1).toPandas()
    assert sorted(rows["position"]) == list(range(6400))
    assert largest_gap(rows, weights) < 1 + 1e-3


def test_sources_of_all_sizes_stay_within_a_block_of_their_share(spark):
    sizes = np.minimum(3000, 1 + np.random.default_rng(2).pareto(1, 150) * 12).astype(int)
    sources = [int(i) for i, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source int")
    rows = mixing.mix_order(docs, block_docs=2).toPandas()
    assert rows["position"].is_unique and len(rows) == len(sources)
    assert largest_gap(rows, dict(enumerate(np.sqrt(sizes)))) < 1 + 1e-3


def test_vector_search_breaks_ties_by_id(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(50)] + [(50, None), (51, [None, 1.0]), (52, [float("nan"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", vector_search.quantised("embedding").alias("vector")).filter("vector is not null")
    found = vector_search.top_vectors(table.filter("vec_id = 2"), table, 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [5, 8, 11, 14, 17]


def test_page_blocks_of_broken_markup():
    assert page_blocks(None) == [] and page_blocks("") == []
    blocks = page_blocks("<p>a<b>b</b> &amp; c<p>d<br>e<script>x<p></script><div class='ad box'>f</di")
    assert [b.text for b in blocks] == ["ab & c", "d", "e", "f"]
    assert blocks[-1].path == ("div", "ad", "box")


def test_page_blocks_keep_text_after_custom_and_self_closed_elements():
    for tag in ("<svg-icon name='x'>", "<select-box>", "<svg/>", "<svg viewBox='0 0 1 1' />", '<svg aria-label="a > b"/>'):
        assert [b.text for b in page_blocks(f"<p>a</p>{tag}<p>b</p>")] == ["a", "b"], tag
    assert [b.text for b in page_blocks("<p>a</p><svg class='x'><text>no</text><path d=''/></svg><p>b</p>")] == ["a", "b"]
    assert [b.text for b in page_blocks("<p>a</p><select><option>no</select-box></select ><p>b</p>")] == ["a", "b"]
