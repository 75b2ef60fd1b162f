"""Language identification by cross-parsing.

A suffix automaton of labelled text per language cuts a new text into the longest phrases that occur
in that language's sample. The closer the language, the longer the phrases: the language that needs
the fewest phrases per character wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.llm.tables import hand_back_memory, text_cuts

UNKNOWN = "und"
CLASSES, OWN_CLASSES = 64, 48  # of characters in a language, and those that hold a single character
BLOCK = 512  # characters parsed side by side; a phrase ends at a block's end


class LanguageModel(NamedTuple):
    """Languages, the class of each character by language, and one table of moves per language.

    ``moves[state * classes + class]`` is the next state's row, plus 1 if a new phrase begins there.
    """

    languages: list[str]
    classes: list[np.ndarray]
    moves: list[np.ndarray]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The moves of the smallest automaton that reads exactly the substrings of ``text``."""
    moves: list[dict[str, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:  # the longer strings of q end elsewhere too: keep a copy for the shorter ones
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def character_classes(sample: str) -> np.ndarray:
    """The class of every character in a language: 0 for those that its sample lacks.

    The most frequent ones have a class of their own. Scripts with thousands of characters share the rest by number,
    so each language has an alphabet as large as its script.
    """
    frequent = sorted(Counter(sample).items(), key=lambda c: (-c[1], c[0]))
    classes = np.zeros(0x110000, dtype=np.uint8)
    for i, (c, _) in enumerate(frequent, 1):
        for form in {c, c.upper()}:
            if len(form) == 1:
                classes[ord(form)] = i if i <= OWN_CLASSES else OWN_CLASSES + 1 + ord(c) % (CLASSES - OWN_CLASSES - 1)
    return classes


def parsing_table(text: str, classes: np.ndarray) -> np.ndarray:
    """The automaton of ``text``, read as classes of characters, as a table that also restarts phrases.

    Rows have an even width, which leaves the lowest bit of a row's start free to tell that a phrase ended.
    """
    width = CLASSES
    of = dict(zip(map(chr, range(width)), range(width)))
    automaton = suffix_automaton("".join(chr(classes[ord(c)]) for c in text))
    table = np.zeros((len(automaton), width), dtype=np.int32)
    for c, state in automaton[0].items():
        table[:, of[c]] = state * width
    table += 1
    for row, moves in zip(table, automaton):
        for c, state in moves.items():
            row[of[c]] = state * width
    table[0, :] |= 1  # the first character always begins a phrase
    return table.ravel()


def training_sample(docs: DataFrame, doc_id: str, text: str, language: str, sample_docs: int,
                    sample_chars: int) -> dict[str, str]:
    """Excerpts of labelled text by language, from at most ``sample_docs`` documents each.

    Documents are drawn by a hash of their id from all labelled rows; each gives ``sample_chars``
    characters from its middle. Ids and texts are read in two passes, so only chosen texts are moved.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    drawn = F.xxhash64(F.col(doc_id).cast("long"))
    chosen = (labelled.groupBy(F.col(language).alias("language"), F.pmod(drawn, F.lit(sample_docs)).alias("place"))
              .agg(F.min(drawn).alias("drawn")).select("language", "drawn"))
    middle = F.greatest(F.lit(1), (F.length(text) - sample_chars) / 2).cast("int")
    rows = (labelled.select(F.col(language).alias("language"), drawn.alias("drawn"),
                            F.substring(F.col(text), middle, F.lit(sample_chars)).alias("text"))
            .join(F.broadcast(chosen), ["language", "drawn"]))  # at most sample_docs rows per language
    found: dict[str, list[str]] = {}
    for r in sorted(rows.collect(), key=lambda r: (r["language"], r["drawn"], r["text"])):
        found.setdefault(r["language"], []).append(r["text"].lower())
    return {name: "\n".join(texts) for name, texts in found.items()}


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
                  sample_docs: int = 64, sample_chars: int = 400) -> LanguageModel:
    """Fit one automaton per value of ``language`` on a bounded sample (see ``training_sample``)."""
    samples = training_sample(docs, doc_id, text, language, sample_docs, sample_chars)
    classes = list(map(character_classes, samples.values()))
    return LanguageModel(list(samples), classes, list(map(parsing_table, samples.values(), classes)))


def phrase_counts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language, all blocks of all texts parsed side by side."""
    blocks = [-(-len(t) // BLOCK) for t in texts]
    codes = np.frombuffer("".join(t.ljust(n * BLOCK, "\0") for t, n in zip(texts, blocks)).encode("utf-32-le", "surrogatepass"),
                          "<u4").reshape(-1, BLOCK)
    sizes = np.concatenate([np.append(np.full(max(n - 1, 0), BLOCK), len(t) - (n - 1) * BLOCK)[:n]
                            for t, n in zip(texts, blocks)]).astype(int) if len(codes) else np.zeros(0, int)
    order = np.argsort(-sizes, kind="stable")  # so that blocks still being read stand in front
    codes, alive = np.ascontiguousarray(codes[order].T), np.searchsorted(-sizes[order], -np.arange(BLOCK), "left")
    counts = np.zeros((len(texts), len(model.languages)), dtype=np.int64)
    of_text = np.repeat(np.arange(len(texts)), blocks)[order]
    for k, (classes, moves) in enumerate(zip(model.classes, model.moves)):
        state, phrases = np.zeros(len(order), dtype=np.int32), np.zeros(len(order), dtype=np.int32)
        for column, n in zip(classes[codes], alive):
            reached = moves[state[:n] + column[:n]]
            ended = reached & 1
            phrases[:n] += ended
            state[:n] = reached - ended
        counts[:, k] = np.bincount(of_text, weights=phrases, minlength=len(texts))
    return counts


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the predicted language of each whole text to ``docs``, as the struct column ``into``.

    Its fields are ``lang_pred``, ``score`` (the winner's share when languages are weighted by their
    phrase length to the 8th power, so 0 to 1) and ``phrase_chars``, the mean length of a phrase in
    the winning language. Texts that are null or hold no letter are ``und`` with 0 in both numbers,
    and so is every text if no language was learned. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("lang_pred string, score double, phrase_chars double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.concat([predicted(texts[cut], shared.value) for cut in text_cuts(texts, 500_000)] or
                            [predicted([], shared.value)], ignore_index=True)
        hand_back_memory()

    return docs.withColumn(into, predict(F.col(text)))


def predicted(texts: list[str], model: LanguageModel) -> pd.DataFrame:
    """Language, score and phrase length of each text (see ``predict_language``)."""
    found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "phrase_chars": 0.0}, index=range(len(texts)))
    known = [i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))]
    if known:
        asked = [texts[i] for i in known]
        counts = np.maximum(phrase_counts(asked, model), 1)
        least = counts.min(axis=1)
        found.loc[known, "lang_pred"] = np.array(model.languages, dtype=object)[counts.argmin(axis=1)]
        found.loc[known, "score"] = 1 / ((least[:, None] / counts) ** 8.0).sum(axis=1)
        found.loc[known, "phrase_chars"] = np.array(list(map(len, asked))) / least
    return found


def id_remainder(doc_id: str, parts: int) -> Column:
    """A document's part of a fixed split: the CRC-32 of its id, written out, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts))
