"""Production settings shared by the corpus jobs and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from loadloom.llm.bpe import BytePairCodec, Vocabulary
from loadloom.llm.mixing import Curriculum, round_robin_schedules
from loadloom.llm.simhash import SimHashDedup
from loadloom.llm.substring_dedup import SubstringDedup

N_SHARDS = 40
CONTEXT_TOKENS = 1024
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
N_NEIGHBOURS = 10
QUERY_ID_STEP = 100

NEAR_DEDUP = SimHashDedup(shingle_words=3, max_distance=2)
PASSAGE_DEDUP = SubstringDedup(window_words=20)

# Source weight schedules: decreasing, increasing and peaking halfway, with means of 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.5, 1.5))
CURRICULUM = Curriculum(round_robin_schedules(SCHEDULES), budget=1.5, max_epochs=2)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE codec for the production vocabulary."""
    return BytePairCodec(
        spark, Vocabulary.read(get_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    )
