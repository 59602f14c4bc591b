"""Token counts of texts under a byte-level BPE vocabulary.

Such tokenizers first cut a text into pre-tokens and encode each on its own,
so a text's count is the sum of its pre-tokens' counts. The vocabulary lists
the pre-tokens that are frequent; their counts go to every task as one table.
All others are encoded where they occur and remembered by the worker. No
pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.sources.tables import read_table

#: The split that byte-level BPE vocabularies of this family are made for.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 512
#: Pre-tokens that a worker remembers before it starts over.
REMEMBERED = 300_000


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _check(definition: dict) -> None:
    """Refuse tokenizers whose counts are not sums over these pre-tokens."""
    split = definition.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    odd = [t["content"] for t in definition.get("added_tokens", []) if t["lstrip"] or t["rstrip"] or t["single_word"]]
    if not plain or definition.get("normalizer") or odd:
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in such vocabularies: itself if it can be printed, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


def _lengths(tokenizer, pieces: list[str]) -> list[int]:
    """Tokens of each pre-token, straight from the merges."""
    tokens = tokenizer.model.tokenize
    return [len(tokens(p.encode().decode("latin-1").translate(_LETTERS))) for p in pieces]


def _frequent(tokenizer, definition: str) -> dict[str, int]:
    """Count of every vocabulary entry that is a whole pre-token."""
    import regex

    whole = regex.compile(PRE_TOKEN)
    special = {t["content"] for t in json.loads(definition).get("added_tokens", [])}
    entries = (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size()))
    pieces = [p for p in dict.fromkeys(entries) if p and "�" not in p and p not in special and whole.fullmatch(p)]
    return dict(zip(pieces, _lengths(tokenizer, pieces), strict=True))


def token_count(text: Column, spark: SparkSession, tokenizer_file: str | None = None) -> Column:
    """Number of tokens of each whole text, as the tokenizers library gives it.

    No begin, end or padding tokens are added. A special token's string inside
    a text counts as that one token, which is the library's default. A NULL or
    empty text has none.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    _check(json.loads(definition))
    shared = spark.sparkContext.broadcast((definition, _frequent(Tokenizer.from_str(definition), definition)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        definition, frequent = shared.value
        tokenizer = Tokenizer.from_str(definition)
        find = regex.compile(PRE_TOKEN).findall
        special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        remembered: dict[str, int] = {}
        for texts in batches:
            counts = []
            for text in texts:
                total = 0
                parts = cut.split(text) if text else []
                for part in parts:
                    pieces = find(part)
                    missing = [p for p in set(pieces).difference(frequent) if p not in remembered]
                    if missing:
                        if len(remembered) > REMEMBERED:
                            remembered.clear()
                            missing = list(set(pieces).difference(frequent))
                        remembered.update(zip(missing, _lengths(tokenizer, missing), strict=True))
                    total += sum(frequent[p] if p in frequent else remembered[p] for p in pieces)
                counts.append(total + max(0, len(parts) - 1))
            yield pd.Series(counts, dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, limit: int = TOKEN_LIMIT, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``, for each row of ``docs``."""
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), docs.sparkSession, tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document of a source folder."""
    return token_counts(read_table(spark, source_dir, "documents"))
