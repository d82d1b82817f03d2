"""Test packed anchors and band buckets against a plain Python reference implementation."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list

from rankdrift.llm import anchors
from tests.comparison import collect_sorted_rows
from tests.feeds import make_df
from tests.llm import corpus


def test_anchors_pack_into_six_longs_and_buckets_map_one_to_one_to_bands(spark):
    rng = random.Random(1)
    trigrams = [word[:3] for word in corpus.generate_random_words(rng, 12)]
    rows = [
        (line, trigram) for line in range(60) for trigram in rng.sample(trigrams, 6)
    ]
    trigrams_df = make_df(spark, rows, "line INT, trigram STRING")
    lines_df = trigrams_df.groupBy("line").agg(
        collect_list(F.hash("trigram")).alias("hashes"),
        anchors.trigram_anchors(trigrams_df.trigram).alias("packed"),
    )
    band_buckets = array(
        *(anchors.band_bucket(lines_df.packed, band) for band in range(24))
    )

    pairs = set()
    for _, hashes, packed, buckets in collect_sorted_rows(
        lines_df.withColumn("buckets", band_buckets)
    ):
        assert len(packed) == 6
        minhashes = [
            min(h * factor % 2**32 for h in hashes) % 2**15
            for factor in anchors._HASH_MULTIPLIERS
        ]
        for band, bucket in enumerate(buckets):
            pairs.add(
                (
                    bucket,
                    (band, *(minhashes[(band + offset) % 24] for offset in (0, 1, 3))),
                )
            )
    buckets, band_signatures = map(set, zip(*pairs))
    assert len(buckets) == len(band_signatures) == len(pairs) < 60 * 24 // 2
