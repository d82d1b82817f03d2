"""Size-limited stratified sampling for classifier training."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, pmod, row_number, xxhash64

MAX_CLASSES = 256

# Salt each class into this many buckets so that no task processes every row of a dominant class.
_PARTS = 250


@dataclass(frozen=True)
class SampleSize:
    """Per-class limits: up to ``documents`` full texts, stopping once they total ``chars`` or more."""

    documents: int
    chars: int


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, size: SampleSize
) -> dict[object, list[str]]:
    """Sample distinct texts from each class deterministically, using a hash of ``doc_id``.

    ``labels`` has the columns ``doc_id`` and ``label``. Rows with a null id, label or text are
    ignored. Raises ``ValueError`` if there are more than ``MAX_CLASSES`` classes.
    """
    labelled = labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    if labels.select("label").dropna().distinct().count() > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} different labels.")
    id_hash = xxhash64("doc_id")
    n_buckets = min(_PARTS, size.documents)
    bucket_window = Window.partitionBy("label", pmod(id_hash, n_buckets)).orderBy(
        id_hash
    )
    ranked = labelled.withColumn("turn", row_number().over(bucket_window))
    sampled_labels = ranked.filter(col("turn") <= size.documents // n_buckets)
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    chars_before = F.sum(length("text")).over(label_window) - length("text")
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(col("text") != "")
        .groupBy("label", "text")
        .agg(F.min(id_hash).alias("draw"))
        .withColumn("chars_before", chars_before)
        .filter(col("chars_before") < size.chars)
        .toArrow()
        .sort_by([("label", "ascending"), ("chars_before", "ascending")])
    )
    texts_by_label = defaultdict(list)
    for label, text in zip(
        sample["label"].to_pylist(), sample["text"].cast("large_binary")
    ):
        texts_by_label[label].append(text.as_py().decode(errors="replace"))
    return dict(texts_by_label)
