import pytest


@pytest.fixture()
def texts(spark):
    """Build ``documents`` from texts made up for a test; ids count from 0."""

    def build(values, extra=False):
        rows = [(i, t, "x") if extra else (i, t) for i, t in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string" + (", bucket string" if extra else ""))

    return build
