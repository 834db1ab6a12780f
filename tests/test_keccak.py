from poolscope.functions.keccak import keccak256_hex, topic_of
from poolscope.operators.chain import ROUTES


def w(v: int) -> str:
    return "%064x" % v


def test_empty_input():
    assert keccak256_hex([""])[0] == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"


def test_event_topics():
    assert topic_of("Transfer(address,address,uint256)") == \
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    assert topic_of("PositionUpdated(address,bytes32,(bytes32,(int32,int32),int128),int128,int128)") == \
        "0xa2d4008be4187c63684f323788e131e1370dbc2205499befe2834005a00c792c"
    assert topic_of("TokenWrapperDeployed(address,uint256,address)") == \
        "0xd156160e7e47c8bdc4102917387c735d32cac065a445a0389a8952835f77478c"


def test_pool_id_and_key_hash():
    config = "0000000000000000000000000000000000000003004000000000000000000064"
    pool_id = keccak256_hex([w(1) + w(2) + config])[0]
    assert pool_id == "0x3420a1a84c29b491c471dbc87a976cce2cbdb6f0af1d7d1e0dc40f2f30a0cebf"
    assert keccak256_hex([w(4) + pool_id[2:]])[0] == \
        "0xfe389925690d884b425658e713b8132dd93f66df3cd39909fc1b2f0ab877b6cf"


def test_multi_block_messages_match_single_calls():
    msgs = ["ab" * n for n in (0, 1, 135, 136, 137, 272, 300)]
    together = keccak256_hex(msgs)
    assert together == [keccak256_hex([m])[0] for m in msgs]
    assert len(set(together)) == len(msgs)


def test_route_table_has_sixteen_kinds():
    assert len({k for _, _, k in ROUTES}) == 16
