"""Remove passages that repeat anywhere in a corpus, told by windows of consecutive words.

Windows that share a minimiser travel as one packed string to its shard (see repeats), where sorting
brings equal windows together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from carelens.llm.repeats import Windows, remove_repeats
from carelens.llm.text import mixed, ranges, run_hashes, word_hashes, word_spans


def remove_repeated_windows(docs: DataFrame, length: int = 35, hot_runs: int = 1000) -> DataFrame:
    """docs with every word removed that a window of `length` words covers whose words also start elsewhere.

    See remove_repeats for the columns and odd rows; units are words. Texts shorter than a window stay whole.
    """
    def match(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        at = ranges(first[:-1], counts)
        one, other = run_hashes(words, length)[at], run_hashes(mixed(words + np.uint64(1)), length)[at]
        order = np.argsort(one, kind="stable")
        same = (one[order][1:] == one[order][:-1]) & (other[order][1:] == other[order][:-1])
        found = np.zeros(len(at), bool)
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        return found

    return remove_repeats(docs, Windows(length, 4, of_words=True, hot_runs=hot_runs), match)
