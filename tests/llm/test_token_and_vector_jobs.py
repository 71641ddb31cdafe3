"""Aligned tokens, packed sequences and hard negatives: whole jobs on small folders, against the libraries and plain Python."""

import collections
import hashlib
import os
import zlib

import numpy as np
import pytest

from halfstar.llm import hard_negatives, queries, sequence_packing
from halfstar.llm.word_units import cut

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
STORY = " ".join(f"word{i}" for i in range(300))
# Made-up texts: null, empty and very long ones, ties and repeats, and white space in all places.
TEXTS = [None, "", " ", "one", STORY, STORY, " leading", "trailing ", "two  spaces", "line\n next \nline", "tab\t end\n", "a" * 5000,
         "x y " * 4000, "été 日本語 😀 don't", "thin  space", "a▁b", "<|endoftext|> is <s> text", "aaa aaaa aaaaa", "nul\x00"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a repeated row and columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "clash", 7, 8.0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, pair string, length long, waste double")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def links_by_hand(text, first, second):
    """Every linked pair of tokens, and the groups as text; None if the bytes differ."""
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    letters = {c: i for i, c in enumerate(_byte_letters())}
    spelled_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a.ids]
    spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
                 second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    whole = (" " + text).encode()
    if not text or b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
        return None
    links, spans = [], []
    for side in (spelled_a, spelled_b):
        ends = np.cumsum([len(s) for s in side]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    j = 0
    for i, (start, end) in enumerate(spans[0]):
        while spans[1][j][1] <= start:
            j += 1
        k = j
        while k < len(b) and spans[1][k][0] < end:
            links.append((a.ids[i], b[k]))
            k += 1
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, (s, e) in zip(ids, side) if low <= s and e <= high)
                       for ids, side in ((a.ids, spans[0]), (b, spans[1]))) for low, high in zip([0, *cuts], cuts)]
    return len(a.ids), len(b), len(groups), links, ";".join(groups)


def _byte_letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


def test_aligned_tokens_equal_a_direct_count(spark, folder, empty):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    texts = [*enumerate(TEXTS), (4, TEXTS[4])]
    by_hand = [(i, links_by_hand(t or "", first, second)) for i, t in texts]
    count = collections.Counter(link for _, found in by_hand if found for link in found[3])
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    want = []
    for i, found in by_hand:
        if found is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, n_groups, links, text = found
        want.append((i, n_a, n_b, n_groups, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sum(w[1] == 0 for w in want) == 3  # null, empty, and a character that the second tokenizer reads as a space
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = queries.aligned_tokens(spark, folder).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert queries.aligned_tokens(spark, empty).count() == 0


def test_rare_pairs_meet_their_counts_in_the_join(spark, folder, monkeypatch):
    want = sorted(map(tuple, queries.aligned_tokens(spark, folder).collect()))
    monkeypatch.setattr("halfstar.llm.token_alignment.FREQUENT_SHARE", 0.01)
    assert sorted(map(tuple, queries.aligned_tokens(spark, folder).collect())) == want


def test_texts_are_cut_only_where_words_encode_alone():
    assert cut("a b  c \nd e ") == ["a", "b  c \nd", "e "] and cut("") == [""] and cut(" x y") == [" x", "y"]


def test_packed_sequences_hold_every_token_once(spark, folder, empty):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    got = queries.packed_sequences(spark, folder).collect()
    want = []
    for i, text in [*enumerate(TEXTS), (4, TEXTS[4])]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids), 2048), len(ids)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(places[-1]) <= 2048
    assert len(sequences) == -(-sum(w[3] for w in want) // 2048)
    assert queries.packed_sequences(spark, empty).count() == 0


def test_partitions_exchange_pieces_until_the_bound_is_met(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PARTITION_ROWS", 50)
    lengths = [int(n) for n in np.random.default_rng(5).integers(1, 60, 2000)]
    packed = sequence_packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long"), 100)
    assert sorted(r.length for r in packed.collect()) == sorted(lengths)
    assert packed.select("sequence_id").distinct().count() <= -(-sum(lengths) // 100) + 1
    with pytest.raises(ValueError):
        sequence_packing.pack(spark.createDataFrame([(101,)], "length long"), 100)


def test_the_bound_counts_pieces_that_cannot_share():
    counts = np.bincount([51] * 10 + [40] * 3, minlength=101)
    weights, most = sequence_packing.dual_feasible(counts)
    assert -(-int(counts @ weights) // most) == 10
    # No two or three lengths that fit together weigh more than one sequence.
    for a in range(101):
        for b in range(a, 101 - a):
            assert weights[a] + weights[b] <= most
            assert all(weights[a] + weights[b] + weights[c] <= most for c in range(b, 101 - a - b))


def test_token_ids_can_be_joined_to_sequences(spark):
    pieces = spark.createDataFrame([(2, b"cd"), (3, b"efg"), (5, b"hijkl")], "length int, token_ids binary")
    found = sequence_packing.join_tokens(sequence_packing.pack(pieces, 5)).collect()
    assert sorted(bytes(r.token_ids) for r in found) == [b"efgcd", b"hijkl"]


def nearest_by_hand(rows):
    """``rows`` are (id, label, vector)."""
    want = []
    for i, label, v in rows:
        if i % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            allowed = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            want += [(i, j, k, n, -p, -q) for k, (q, n, _) in enumerate(allowed, 1)]
    return sorted(want)


def test_hard_negatives_equal_a_full_comparison(spark, empty, tmp_path):
    random = np.random.default_rng(3)
    # Made-up vectors: some in tight groups, many copies of one, and rows that take no part.
    centres = random.normal(size=(8, 12))
    vectors = [[float(x) for x in np.float32(centres[i % 8] + random.normal(size=12) * (i % 3) * 0.1)] for i in range(600)]
    vectors[50:110] = [vectors[100]] * 60
    labels = [i % 8 if i % 5 else 3 for i in range(600)]
    odd = [(1000, None, 1), (1100, [None, 1.0], 1), (1200, [float("nan")], 1), (1300, [float("inf")], 1), (1400, vectors[0], None), (1500, [], 3)]
    table = [*((i, v, n) for i, (v, n) in enumerate(zip(vectors, labels))), (7, vectors[7], labels[7]), *odd]
    spark.createDataFrame(table, "vec_id long, embedding array<float>, label int") \
        .selectExpr("*", "'clash' as id", "1 as part").write.parquet(f"{tmp_path}/embeddings.parquet")
    used = [(i, (n + 1) % 10 if i % 7 == 0 else n, [int(np.floor(256 * x)) for x in v]) for i, (v, n) in enumerate(zip(vectors, labels))]
    want = nearest_by_hand([*used, (1500, 3, [])])
    assert sorted(map(tuple, queries.mined_negatives(spark, str(tmp_path)).collect())) == want and len(want) > 50
    assert queries.mined_negatives(spark, empty).count() == 0


def test_most_vectors_outside_an_anchors_group_are_never_verified():
    random = np.random.default_rng(4)
    centres = np.eye(16, dtype=np.int64) * 1000
    bucket = hard_negatives.Bucket(np.repeat(centres, 100, axis=0) + random.integers(-50, 50, (1600, 16)))
    scores = bucket.vectors @ centres.T
    low, high = bucket.feasible(centres, np.full(16, 900_000), np.arange(16)[:, None])
    inside = (bucket.vectors >= low[:, 0]) & (bucket.vectors <= high[:, 0])
    assert inside[scores >= 900_000].all() and inside.mean() < 0.07
    found = [np.stack(f) for f in bucket.search(centres, np.full(16, 900_000))]
    assert sorted(map(tuple, np.concatenate(found, axis=1).T.tolist())) == sorted(
        (int(k), int(r), int(scores[r, k])) for r, k in zip(*np.nonzero(scores >= 900_000)))
