"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities over one fixed public vocabulary of
pieces.  A word's probability is the sum over all ways to cut it into pieces,
found by a forward pass over its letters; a text's is the product over its words.
Words may have any length: Chinese and Japanese, for one, don't part theirs by spaces.
The piece probabilities are learned by expectation-maximisation from word counts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.common import id_bucket, mix, read_table, text_slices

UNKNOWN = "und"
_SHORT_WORD, _CHUNK, _PART = 40, 1 << 14, 32
_BASE, _WORD_START = 0x9E3779B97F4A7C15, np.uint64(0x5F5F5F5F5F5F5F5F)
_LEAST = 1e-7


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Words:
    """The distinct words of some texts: runs of letters in lower case."""

    letters: np.ndarray | None = None

    def __init__(self, texts: list[str | None]) -> None:
        if Words.letters is None:
            Words.letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool)
        lower = [(text or "").lower() for text in texts]
        codes = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = np.concatenate(([False], Words.letters[codes], [False]))
        begin, end = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(~letter[1:] & letter[:-1])
        size = end - begin
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64)) * _powers(_BASE, len(codes)), out=self.sums[1:])
        self.inverse = _powers(pow(_BASE, -1, 2**64), len(codes) + 1)
        _, first, self.at = np.unique(self.hashes(begin, size), return_index=True, return_inverse=True)
        self.begin, self.size = begin[first], size[first]
        ends = np.cumsum([len(x) + 1 for x in lower])
        self.text = np.searchsorted(ends, begin, side="right")
        self.texts = len(texts)

    def hashes(self, begin: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[begin + size] - self.sums[begin]) * self.inverse[begin]

    def lattices(self, pieces: np.ndarray, longest: int):
        """For words of up to 40 letters, in chunks of similar length: their numbers, and the edges (end, size, words, pieces) in order of their ends.

        A letter that is no piece by itself has the piece number len(pieces).
        """
        order = np.argsort(-self.size, kind="stable")
        order = order[self.size[order] <= _SHORT_WORD]
        for i in range(0, len(order), _CHUNK):
            words = order[i : i + _CHUNK]
            edges = []
            for end in range(1, int(self.size[words[0]]) + 1):
                long = int(np.searchsorted(-self.size[words], -end, side="right"))
                for size in range(1, min(end, longest) + 1):
                    wanted = self.hashes(self.begin[words[:long]] + (end - size), size)
                    wanted = wanted ^ _WORD_START if end == size else wanted
                    found = np.minimum(np.searchsorted(pieces, wanted), len(pieces) - 1)
                    hit = pieces[found] == wanted
                    rows = np.arange(long) if size == 1 else np.flatnonzero(hit)
                    piece = np.where(hit, found, len(pieces)) if size == 1 else found[rows]
                    edges.append((end, size, rows.astype(np.int32), piece.astype(np.int32)))
            yield words, edges

    def long_words(self) -> np.ndarray:
        return np.flatnonzero(self.size > _SHORT_WORD)

    def endings(self, word: int, start: int, pieces: np.ndarray, longest: int) -> np.ndarray:
        """The pieces that end at each letter of one part of a word, from `start`: a column for each size, the longest first.

        A letter that is no piece by itself has the number len(pieces); where there is no piece, it is one more.
        """
        ends = np.arange(start + 1, min(start + _PART, self.size[word]) + 1)[:, None]
        sizes = np.arange(longest, 0, -1)
        inside = np.minimum(sizes, ends)
        wanted = self.hashes(self.begin[word] + ends - inside, inside) ^ np.where(ends == sizes, _WORD_START, np.uint64(0))
        found = np.minimum(np.searchsorted(pieces, wanted), len(pieces) - 1)
        return np.where((sizes <= ends) & (pieces[found] == wanted), found, len(pieces) + (sizes > 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: np.ndarray  # sorted hashes
    chances: np.ndarray  # a row for each piece and one for unknown letters, a column for each language
    longest: int  # letters in the longest piece

    def forward(self, words: np.ndarray, edges: list) -> np.ndarray:
        sums = np.zeros((len(words), edges[-1][0] + 1, len(self.languages)))
        sums[:, 0] = 1
        for end, size, rows, piece in edges:
            sums[rows, end] += sums[rows, end - size] * self.chances[piece]
        return sums

    def forward_long(self, words: Words, word: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The logarithm of a long word's probability, and the forward sums of its parts.

        Each part's sums begin with the last ones of the part before, scaled so that
        the last is 1; no sum then becomes too small for a floating-point number.
        """
        chances = np.concatenate((self.chances, np.zeros((1, len(self.languages)))))
        log, parts = np.zeros(len(self.languages)), []
        before = np.zeros((self.longest, len(self.languages)))
        before[-1] = 1
        for start in range(0, int(words.size[word]), _PART):
            chance = chances[words.endings(word, start, self.pieces, self.longest)]
            sums = np.concatenate((before, np.zeros((len(chance), len(self.languages)))))
            for i, here in enumerate(chance):
                sums[self.longest + i] = (sums[i : i + self.longest] * here).sum(axis=0)
            parts.append(sums)
            log += np.log(sums[-1])
            before = sums[-self.longest :] / sums[-1]
        return log, parts

    def count_long(self, words: Words, word: int, weight: np.ndarray, seen: np.ndarray) -> None:
        """Add to `seen` how often each piece is expected in a long word that occurs `weight` times in each language."""
        chances = np.concatenate((self.chances, np.zeros((1, len(self.languages)))))
        parts = self.forward_long(words, word)[1]
        after = np.zeros((self.longest, len(self.languages)))
        after[-1] = weight
        for number, sums in reversed(list(enumerate(parts))):
            piece = words.endings(word, number * _PART, self.pieces, self.longest)
            cuts = np.zeros_like(sums)  # how often a piece ends at each letter
            cuts[-self.longest :] = after
            used = chances[piece]
            for i in range(len(piece) - 1, -1, -1):
                end = self.longest + i
                used[i] *= sums[i:end] * (cuts[end] / sums[end])
                cuts[i:end] += used[i]
            real = piece < len(seen)
            np.add.at(seen, piece[real], used[real])
            after = cuts[: self.longest]

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and that language's share of the probability, all languages being as likely beforehand."""
        words = Words(texts)
        log = np.zeros((len(words.size), len(self.languages)))
        for at, edges in words.lattices(self.pieces, self.longest):
            log[at] = np.log(self.forward(at, edges)[np.arange(len(at)), words.size[at]])
        for word in words.long_words():
            log[word] = self.forward_long(words, word)[0]
        total = np.stack([np.bincount(words.text, x[words.at], words.texts) for x in log.T], axis=1) if self.languages else np.zeros((len(texts), 1))
        share = np.exp(total - total.max(axis=1, keepdims=True))
        known = (np.bincount(words.text, minlength=words.texts) > 0) & bool(self.languages)
        names = np.array([*self.languages, UNKNOWN], object)
        return np.where(known, names[share.argmax(axis=1)], UNKNOWN), np.where(known, 1 / share.sum(axis=1), 0.0)


def read_pieces(vocabulary: str) -> tuple[np.ndarray, int]:
    """The hashes of a SentencePiece model's letter pieces, those that begin words marked, and the most letters in one; case is ignored."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    found, longest = set(), 1
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).lower()
        letters = piece.removeprefix("▁")
        if letters.isalpha() and not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            codes = np.array([ord(c) for c in letters], np.uint64)
            value = (mix(codes) * _powers(_BASE, len(codes))).sum()
            found.add(int(value ^ _WORD_START if piece != letters else value))
            longest = max(longest, len(letters))
    return np.array(sorted(found), np.uint64), longest


def train(docs: DataFrame, vocabulary: str, per_language: int = 1000, rounds: int = 4) -> LanguageModel:
    """Learn piece probabilities from text and lang.

    The model is fitted on the driver, on the word counts of about `per_language`
    different texts of each language, chosen by a hash of the text.  Copies of a text
    count once, so that a language made up of few texts is learned from all of them.
    Rows without text or lang are left out.  A frame without any gives a model that answers `und`.
    """
    usable = docs.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["texts"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)]) if sizes else F.create_map()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.filter(draw < rate[F.col("lang")]).distinct() if sizes else usable
    counts = sample.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).groupBy("lang", "word").count().toArrow()
    lang = counts.column("lang").combine_chunks().dictionary_encode()
    languages, (pieces, longest) = sorted(lang.dictionary.to_pylist()), read_pieces(vocabulary)
    language = np.array([languages.index(x) for x in lang.dictionary.to_pylist()], np.int64)[lang.indices.to_numpy()]
    words = Words(counts.column("word").to_pylist())
    weight = np.zeros((len(words.size), len(languages)))
    np.add.at(weight, (words.at, language[words.text]), counts.column("count").to_numpy()[words.text])
    model = LanguageModel(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)), longest)
    for _ in range(rounds):
        seen = np.full(model.chances.shape, 1e-3)
        for at, edges in words.lattices(pieces, longest):  # made anew each time, to hold one chunk at once
            ahead = model.forward(at, edges)
            back = np.zeros_like(ahead)
            back[np.arange(len(at)), words.size[at]] = weight[at] / ahead[np.arange(len(at)), words.size[at]]
            for end, size, rows, piece in reversed(edges):
                step = back[rows, end] * model.chances[piece]
                back[rows, end - size] += step
                np.add.at(seen, piece, step * ahead[rows, end - size])
        for word in words.long_words():
            model.count_long(words, word, weight[word], seen)
        model = LanguageModel(languages, pieces, np.maximum(seen / seen.sum(axis=0), _LEAST), longest)
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Add lang_pred and score (0 to 1) from the column `text` alone; `keep` names the columns to carry along.

    Texts that are null or hold no letter get `und` and score 0.  Ties go to the
    first language by name.  Repeated rows are each answered.  Whole texts are read,
    whatever their length, and words of any length.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 21):
                language, score = model.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({k: part.column(k) for k in keep} | {"lang_pred": pa.array(language, pa.string()), "score": score})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{kept}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with a score of `least` or more; the columns stay as they are."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 21):
                language, score = model.score(part.column("text").to_pylist())
                yield part.filter(pa.array((language != UNKNOWN) & (score >= least), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def public_vocabulary() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them, split by a hash of the id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 4) == 2, F.lit(False))
    model = train(docs.filter(~held_out), public_vocabulary())
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model, ["doc_id", "held_out"])
