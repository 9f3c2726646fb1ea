import numpy as np
import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_texts,
    prose,
    write_tables,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    documents = make_edge_case_documents()
    labels = [
        {"doc_id": row["doc_id"], "quality": int("$" not in (row["text"] or ""))}
        for row in documents[5:]
    ]
    labels += [
        {"doc_id": -3, "quality": None},
        {"doc_id": 999, "quality": 0},
        {"doc_id": None, "quality": 1},
    ]
    vectors = np.random.default_rng(0).standard_normal((300, 8)).tolist()
    vectors[50:250:50] = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8]
    vectors[1:12] = [
        [],
        [float("-inf")] * 8,
        [1e-30] * 8,
        [3e38] * 8,
        *[vectors[0]] * 7,
    ]
    html_bodies = [
        *make_edge_case_texts(),
        *["é" * 500, "x" * 999, None, prose(0, 300)] * 3,
        *(prose(seed, 200) for seed in range(60)),
    ]
    urls = (
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    )
    tables = {
        "documents": documents,
        "labels": labels,
        "embeddings": [
            {"vec_id": index, "embedding": vector}
            for index, vector in enumerate(vectors)
        ],
        "pages": [
            {"page_id": index - 2, "url": urls[index % 4], "html": html}
            for index, html in enumerate(html_bodies)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
