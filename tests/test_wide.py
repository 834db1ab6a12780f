import random
from decimal import Decimal

from pyspark.sql import functions as F

from poolscope.functions import wide
from poolscope.operators import decode

# Packed swap payloads and a TWAMM execution payload with their expected fields.
S1 = ("0x9995855c00494d039ab6792f18e368e530dff93112f9571ed354b82e74b3b03938d2d7d26c61897be74024a7170b8052743de8b900"
      "0000000000000000b1a2bc2ec50000fffffffffffffffffffffffff86e62730000000000000000000004114007e32b4000a01a8f32a3"
      "986eab505efec98825")
S2 = ("0x85cdb1e5cf646550e25c4d587ef02bcf5a2b7d277d7ee01726b349da3cf2c5af88a965579f3f241693e4c63b19dcbb02ed3c6ff300"
      "00000000000000000000021f3fe7f3fffffffffffffffffffffffde0881f40000000000000000000009fce1f0d7441800000004002f4"
      "19f7d06ec000000168")
S3 = ("0x85cdb1e5cf646550e25c4d587ef02bcf5a2b7d270e647f6d174aa84c22fddeef0af92262b878ba6f86094e54dbec558c0a53ab79ff"
      "fffffffffffffffffffffde0c0180d0000000000000000000000021f6ef97d00000000000000000002ce813a757e1c800000004002a9"
      "7abf1a21af00000144")
T1 = "0x12f9571ed354b82e74b3b03938d2d7d26c61897be74024a7170b8052743de8b90000000000ca1c01357e84b027e90000000000000000000000000000"

SWAP_EXPECTED = {
    S1: (50000000000000000, -126983565, 4472135213867, "12989159145539564760192658383568896", -20346843),
    S2: (9114216435, -9117884608, 175707633054785, "340343709157175265534930593900321046528", 360),
    S3: (-9114216435, 9117301117, 790004380302876, "340337655104615029628450329723475591168", 324),
}


def _logs(spark, kind, payloads):
    return spark.createDataFrame([(kind, p) for p in payloads], "kind string, data string")


def test_swap_golden_vectors(spark):
    rows = decode.decode_kind(_logs(spark, "swaps", list(SWAP_EXPECTED)), "swaps").collect()
    for r in rows:
        d0, d1, liq, sqrt, tick = SWAP_EXPECTED[r.data]
        assert (int(r.delta0), int(r.delta1), int(r.liquidity_after), r.sqrt_ratio_after, r.tick_after) == \
            (d0, d1, liq, sqrt, tick)
        assert r._range_ok and not r._short


def test_swap_payload_missing_leading_zero_bytes_and_extra_bytes(spark):
    # made-up payloads: S1 with two extra leading bytes, and S1 with its locker's
    # leading zero byte removed (the locker is replaced by one starting with 00)
    zero_locker = "0x00" + S1[4:]
    extra = "0xabcd" + S1[2:]
    rows = decode.decode_kind(_logs(spark, "swaps", [extra, "0x" + zero_locker[4:]]), "swaps").collect()
    for r in rows:
        assert int(r.delta0) == 50000000000000000 and r.tick_after == -20346843


def test_twamm_execution_golden_vector(spark):
    r = decode.decode_kind(_logs(spark, "twamm_virtual_order_executions", [T1]),
                           "twamm_virtual_order_executions").first()
    assert int(r.token0_sale_rate) == 3728260255814876407785
    assert int(r.token1_sale_rate) == 0


def _signed(h: str, bits: int) -> int:
    v = int(h, 16)
    return v - (1 << bits) if v >= 1 << (bits - 1) else v


def test_wide_conversions_match_python_integers(spark):
    rnd = random.Random(7)
    edge = [0, 1, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**127 - 1, 2**127, 2**128 - 1]
    vals = edge + [rnd.getrandbits(rnd.randrange(1, 129)) for _ in range(400)]
    rows = [("%032x" % v, "%064x" % (v * 3 + 17), "%024x" % (v % 2**96)) for v in vals]
    df = spark.createDataFrame(rows, "a string, w string, c string")
    out = df.select("a", "w", "c", wide.u128(F.col("a")).alias("u"), wide.i128(F.col("a")).alias("i"),
                    wide.hex_to_digits(F.col("w"), 32).alias("d"), wide.compact_sqrt_ratio(F.col("c")).alias("s"),
                    wide.u128_fits(F.col("a")).alias("uf"), wide.i128_fits(F.col("a")).alias("if_")).collect()
    for r in out:
        u, i = int(r.a, 16), _signed(r.a, 128)
        assert r.uf == (u < 10**38) and r.if_ == (abs(i) < 10**38)
        assert (None if r.u is None else int(r.u)) == (u if u < 10**38 else None)
        assert (None if r.i is None else int(r.i)) == (i if abs(i) < 10**38 else None)
        assert r.d == str(int(r.w, 16))
        c = int(r.c, 16)
        assert r.s == str((c & (2**94 - 1)) * 2 ** (2 + 32 * (c >> 94)))


def test_fee_arithmetic_is_exact(spark):
    rnd = random.Random(11)
    q = 2**64
    fees = [0, 1, 2**62, 2**63, q - 1, 3377699720527872]
    amounts = [0, 1, -1, 10**27, -(10**27), 10**37, -(10**37), 2**64 + 5] + \
        [rnd.randrange(-(10**30), 10**30) for _ in range(300)]
    rows = [(Decimal(a), Decimal(f)) for a in amounts for f in fees]
    df = spark.createDataFrame(rows, "a decimal(38,0), fee decimal(20,0)")
    out = df.select("a", "fee", wide.floor_mul_fee_div_q(F.col("a"), F.col("fee")).alias("fl")).collect()
    for r in out:
        assert int(r.fl) == (int(r.a) * int(r.fee)) // q
    # the ceiling is only defined where it fits 38 digits; wider results fail the job
    fits = [(a, f) for a, f in rows if abs(-((-int(a) * q) // (q - int(f)))) < 10**37]
    df = spark.createDataFrame(fits, "a decimal(38,0), fee decimal(20,0)")
    d = wide.lit_dec(q) - F.col("fee")
    for r in df.select("a", "fee", wide.ceil_signed_mul_q_div(F.col("a"), d).alias("ce")).collect():
        a, f = int(r.a), int(r.fee)
        assert int(r.ce) == -((-a * q) // (q - f))


def test_products_of_large_amounts(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(-(10**37), 10**37), rnd.randrange(-(10**37), 10**37)) for _ in range(200)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "x decimal(38,0), y decimal(38,0)")
    coeffs = wide.product_coefficients(F.col("x"), F.col("y"))
    out = df.select("x", "y", wide.coefficients_to_digits(coeffs).alias("p")).collect()
    for r in out:
        assert r.p == str(abs(int(r.x) * int(r.y)))
