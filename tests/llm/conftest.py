"""Corpus fixture for comparing end-to-end queries with reference implementations."""

import pytest

from tests.llm import made_up


@pytest.fixture
def corpus_with(sample_dir, tmp_path):
    """A factory that writes the sample, edge-case and any extra texts to a data directory."""

    def write_corpus(*extra_texts):
        all_texts = [
            *made_up.read_texts(sample_dir).values(),
            *made_up.EDGE_CASE_TEXTS,
            *extra_texts,
        ]
        return made_up.write_data_folder(tmp_path, all_texts)

    return write_corpus
