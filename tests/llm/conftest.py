import pytest


@pytest.fixture()
def docs(spark):
    """Builds documents with columns that clash with the operators' own names."""
    def build(*rows):
        return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, slot string, score string")
    return build
