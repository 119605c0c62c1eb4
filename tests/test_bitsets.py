from pyspark.sql import functions as F

from skyledger.operators import bitsets
from tests.support.tables import make_df


def test_bitset_membership_is_exact(spark):
    members = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_members = [-64, 1, 31, 62, 128, None]
    number = F.col("number")
    bitset = bitsets.build_bitset(
        make_df(spark, zip([*members, 0, None]), number="bigint"), number
    )
    df = make_df(spark, zip(members + non_members), number="bigint")
    flagged_rows = bitsets.flag_members(df, number, bitset, "is_member").collect()
    assert len(flagged_rows) == len(members + non_members)
    assert dict(flagged_rows) == dict.fromkeys(members, True) | dict.fromkeys(
        non_members, False
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, NULL, 'x') AS text")
    flag_matches = bitsets.sieve(df.where("id % 10 = 0"))
    matched_df = flag_matches(
        df.withColumn("id", F.col("id").cast("int")), "caught"
    ).where("caught")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 2000 and false_positives < 1800
