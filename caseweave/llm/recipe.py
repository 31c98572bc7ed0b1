"""Model training and source mixing configuration shared by the corpus jobs and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from caseweave.llm.mixing import assign_cyclic_weights, plan_mix
from caseweave.llm.texts import word_count
from caseweave.llm.toxicity import ToxicityModel, fit_toxicity
from caseweave.sources.storage import materialize

SOURCE_WEIGHTS = (1, 2, 3)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to the documents labeled `toxic`. Negative labels are only used to estimate the class prior."""
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0]
    return fit_toxicity(docs, labels.where("toxic = 1"), prior or 0.0)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's id, source and `size` in words, materialized so the texts are scanned only once."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def plan_weighted_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, with `SOURCE_WEIGHTS` assigned to the sources round-robin."""
    return plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
