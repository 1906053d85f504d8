"""Fixtures that provide sample, edge-case and empty corpora and run jobs on them."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    shared_line = generate_text("line", 12)
    benchmark_text = generate_text("item", 20)
    base_text = generate_text("base", 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        replace_random_words(base_text, 2, 1),
        replace_random_words(base_text, 30, 2),
    ]
    texts += [
        f"{generate_text(seed)}\n \t{shared_line.upper()}\r\n{shared_line}"
        for seed in range(6)
    ]
    texts += [
        f"{generate_text('host')} {benchmark_text}",
        f"{generate_text('long', 900)}, {benchmark_text.title()}!",
        "Yes: no.",
    ]
    # The toxic texts and chat turns are synthetic test data.
    texts += [f"{generate_text(-seed)} you stupid idiot" for seed in range(1, 21)]
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=[
            (index - 5, text, None, f"s{index % 2}") for index, text in enumerate(texts)
        ],
        labels=[
            (index - 5, None, int("idiot" in str(text)))
            for index, text in enumerate(texts)
        ],
        benchmark=[
            (10, benchmark_text),
            (9, benchmark_text),
            (2, "yes no"),
            (3, None),
            (4, "?!"),
            (2, "one"),
        ],
        pages=[
            (0, None, None),
            (1, "", ""),
            (2, "no host", "<p>a"),
            (3, "x://A.org", "<"),
        ],
        conversations=[(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a")]
        * 2,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_on_corpora(spark, sample_dir, awkward_corpus, empty_corpus):
    """Run a job on all three corpora concurrently, since one small run leaves cores idle."""

    def run_job(job, input_dir):
        return job(spark, input_dir).toArrow()

    @cache
    def run_concurrently(job):
        with ThreadPoolExecutor() as pool:
            input_dirs = (sample_dir, awkward_corpus, empty_corpus)
            return {
                input_dir: pool.submit(run_job, job, input_dir)
                for input_dir in input_dirs
            }

    return run_concurrently


@pytest.fixture
def result_of(run_on_corpora, corpus):
    """Return a function that gets a job's result on `corpus` as an Arrow table."""
    return lambda job: run_on_corpora(job)[corpus].result()
