"""Token ids, counts and packed sequences against the tokenizer libraries themselves."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelforge.llm import pieces, queries, sequence_files, slack_packing, tables, token_counts


@pytest.fixture(scope="module")
def sentencepiece_model(model):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def word_tokenizer(model):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model(queries.WORD_TOKENIZER).decode())


@pytest.fixture(scope="module")
def words_known(model):
    return tables.word_table(model(queries.WORD_TOKENIZER))


def ids_of(model, name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model(name).decode()).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(odd_docs, odd_texts, model):
    found = {r["doc_id"]: r for r in token_counts.token_counts(odd_docs, model(queries.BYTE_TOKENIZER)).collect()}
    assert len(found) == len(odd_texts)
    for i, t in enumerate(odd_texts):
        assert found[i]["n_tokens"] == len(ids_of(model, queries.BYTE_TOKENIZER, t))
        assert found[i]["n_bytes"] == len((t or "").encode())


def test_pieces_and_decoded_text_equal_the_library(odd_docs, odd_texts, model, sentencepiece_model):
    found = {r["doc_id"]: r for r in pieces.encode_pieces(odd_docs, model(queries.PIECE_MODEL), decoded=True).collect()}
    assert len(found) == len(odd_texts)
    for i, t in enumerate(odd_texts):
        want = sentencepiece_model.encode(t or "") + [sentencepiece_model.eos_id()]
        assert found[i]["ids"] == want
        assert found[i]["decoded"] == sentencepiece_model.decode(want)


spaced = st.text(st.sampled_from(" \n\t▁aBé1'.s\x1c\x85 漢"), max_size=20)


@settings(max_examples=300, deadline=None)
@given(spaced)
def test_chunks_encode_as_whole_texts_do(model, sentencepiece_model, text):
    chunks = tables.piece_chunks(text)
    known = tables.piece_table(model(queries.PIECE_MODEL), "<i4").covering([chunks])
    assert np.frombuffer(b"".join(known[c] for c in chunks), "<i4").tolist() == sentencepiece_model.encode(text)


western = st.text(st.sampled_from("aZ'sTé ÉßÄöÿÞ×÷µ<|>9½e\u0301–ŒİΣ"), max_size=20)


@settings(max_examples=500, deadline=None)
@given(western)
def test_words_encode_as_whole_texts_do(word_tokenizer, words_known, text):
    chunks = tables.word_chunks(text)
    known = words_known.covering([chunks])
    found = np.frombuffer(b"".join(known[c] for c in chunks), "<u4").tolist()
    assert found == word_tokenizer.encode(text, add_special_tokens=False).ids


def test_full_table_starts_anew_and_still_answers():
    table = tables.ChunkTable(lambda new: map(len, new), {"frequent": 8}, limit=3)
    for chunks in (["a", "bb"], ["ccc", "dddd"], ["a", "frequent"]):
        assert [table.covering([chunks])[c] for c in chunks] == list(map(len, chunks))
    assert len(table.values) <= 3


def test_packed_rows_hold_every_document_without_loss(odd_docs, odd_texts, model, sentencepiece_model):
    rows = sequence_files.packed_sequences(odd_docs, model(queries.PIECE_MODEL), 512).collect()
    pieces_of: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        ids, positions = (np.frombuffer(r[c], "<u2").tolist() for c in ("input_ids", "position_ids"))
        assert len(ids) == len(positions) == 512 and r["cu_seqlens"][-1] <= 512
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            pieces_of.setdefault(doc, {})[start] = ids[a:b]
            assert positions[a:b] == list(range(b - a))
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, t in enumerate(odd_texts):
        assert sum((p for _, p in sorted(pieces_of[i].items())), []) == sentencepiece_model.encode(t or "") + [2]


def test_written_sequences_are_those_packed(odd_docs, no_docs, model, tmp_path):
    given_model = model(queries.PIECE_MODEL)
    written = sequence_files.write_sequences(odd_docs, str(tmp_path / "ids"), given_model, 512)
    packed = sequence_files.packed_sequences(odd_docs, given_model, 512)
    assert written.schema == packed.schema
    assert sorted(written.collect()) == sorted(packed.collect())
    assert sequence_files.write_sequences(no_docs, str(tmp_path / "none"), given_model).count() == 0
    with pytest.raises(Exception, match="(?i)exists"):
        sequence_files.write_sequences(odd_docs, str(tmp_path / "ids"), given_model)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_fit_takes_the_fullest_sequence_with_room(lengths):
    room: list[int] = []
    want: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [r for r in room if r >= lengths[item]]
        if fits:
            at = max(i for i, r in enumerate(room) if r == min(fits))
        else:
            at = len(room)
            room.append(30)
            want.append([])
        room[at] -= lengths[item]
        want[at].append(item)
    found = sequence_files.best_fit_decreasing(lengths, 30)
    assert sorted(sum(found, [])) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in s) <= 30 for s in found)
    assert len(found) == len(want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=14), st.integers(0, 3))
def test_fullest_combination_equals_exhaustive_search(lengths, extra):
    capacity, longest = 12 + extra, max(lengths)
    counts = [lengths.count(n) for n in range(capacity + 1)]
    sums = {longest}
    rest = list(lengths)
    rest.remove(longest)
    for n in rest:
        sums |= {s + n for s in sums if s + n <= capacity}
    chosen = slack_packing.fullest(counts, capacity, longest)
    assert sum(n * times for n, times in chosen.items()) == max(sums)
    assert all(times <= counts[n] for n, times in chosen.items())


def test_slack_packing_places_every_piece_once(odd_docs, odd_texts, model):
    rows = slack_packing.pack_documents(odd_docs, model(queries.WORD_TOKENIZER), 512).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    pieces_of: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces_of.setdefault(r["doc_id"], {})[r["piece"]] = np.frombuffer(r["ids"], "<u4").tolist()
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    tokens = 0
    for i, t in enumerate(odd_texts):
        want = ids_of(model, queries.WORD_TOKENIZER, t) + [0]
        assert sum((p for _, p in sorted(pieces_of[i].items())), []) == want
        tokens += len(want)
    assert len(sequences) == -(-tokens // 512)


def test_empty_tables_give_empty_results(no_docs, model):
    assert token_counts.token_counts(no_docs, model(queries.BYTE_TOKENIZER)).count() == 0
    assert pieces.encode_pieces(no_docs, model(queries.PIECE_MODEL)).count() == 0
    assert sequence_files.packed_sequences(no_docs, model(queries.PIECE_MODEL)).count() == 0
    assert slack_packing.pack_documents(no_docs, model(queries.WORD_TOKENIZER)).count() == 0
