"""All 16 event kinds, the quarantine and the pool queries against a plain-Python decoder of the raw feed."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from poolscope import schemas
from poolscope.functions.keccak import keccak256_bytes
from poolscope.operators import decode
from poolscope.plans import feed_jobs

# The first topic of each event, by the contract that emits it. Packed payloads have no topic.
TOPICS = {
    ("core", None): "swaps",
    ("core", "0x5e4688b340694b7c7fd30047fd082117dc46e32acfbf81a44bb1fac0ae65154d"): "pool_initializations",
    ("core", "0xa2d4008be4187c63684f323788e131e1370dbc2205499befe2834005a00c792c"): "position_updates",
    ("core", "0xbb3992d83c721f12a8f32242e0d21c3613949c6a69d2a35deecdf6943a61c8b2"): "position_fees_collected",
    ("core", "0x8fc241308ffc17817e6a8c6a52a8f7cd4931dfca0c539fd35a630311c7e4c57b"): "protocol_fees_withdrawn",
    ("core", "0xf7e050d866774820d81a86ca676f3afe7bc72603ee893f82e99c08fbde39af6c"): "fees_accumulated",
    ("core", "0xec1256266e470abb868620c851f6bde2a3ff602549dcad318ab9ccfcb2977f14"): "extension_registrations",
    ("positions", "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"): "position_transfers",
    ("orders", "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"): "order_transfers",
    ("twamm", None): "twamm_virtual_order_executions",
    ("twamm", "0x7c8a7287149dd38ccf269c60c4074a91adb99a9df90bff524e1f75d3e99e1b0b"): "twamm_order_updates",
    ("twamm", "0x7fce005f86d524b780c41f8bf45b002bef31a9d576e64498b27aedef4ff7220a"): "twamm_proceeds_withdrawals",
    ("oracle", None): "oracle_snapshots",
    ("incentives", "0x15cbc3785d6c225df42bdfaec854f81d0afcccdcefaeabef19179ed59d52f3d5"): "incentives_funded",
    ("incentives", "0xd6206cb67c5fd50198d5d210338167aed7b5ec0c9ada8ca37adb3f74ea03395d"): "incentives_refunded",
    ("token_wrapper_factory", "0xd156160e7e47c8bdc4102917387c735d32cac065a445a0389a8952835f77478c"): "token_wrapper_deployed",
}
LARGEST = 10 ** 38 - 1


def _hex(number: int, digits: int) -> str:
    return f"0x{number:0{digits}x}"


def _signed(number: int, bits: int) -> int:
    number &= (1 << bits) - 1
    return number - (1 << bits) if number >> (bits - 1) else number


def _hash(*numbers: int) -> str:
    return "0x" + keccak256_bytes([b"".join(n.to_bytes(32, "big") for n in numbers)])[0].hex()


def _expanded(ratio: int) -> int:
    return (ratio & (1 << 94) - 1) << (2 + 32 * (ratio >> 94))


class Rejected(Exception):
    pass


class Decoder:
    """Decodes logs one by one, given the known pools and extension registrations."""

    def __init__(self, pools, registrations):
        self.pools, self.cores = pools, registrations

    def pool(self, core, pool_id):
        if (core, pool_id) not in self.pools:
            raise Rejected("unknown_pool")
        return self.pools[core, pool_id]

    def extension_pool(self, emitter, pool_id):
        if len(self.cores[emitter]) != 1:
            raise Rejected("unknown_extension")
        return self.pool(self.cores[emitter][0], pool_id)

    def __call__(self, kind, emitter, log):
        data = bytes.fromhex((log["data"] or "").lower().removeprefix("0x"))
        return getattr(self, kind)(emitter, data, log["topics"])

    @staticmethod
    def words(data, count):
        if len(data) < 32 * count:
            raise Rejected("short_payload")
        return [int.from_bytes(data[32 * i:32 * i + 32], "big") for i in range(count)]

    @staticmethod
    def fitting(*amounts):
        if any(abs(a) > LARGEST for a in amounts):
            raise Rejected("out_of_range")
        return amounts

    @staticmethod
    def packed(data, *sizes):
        data = data.rjust(sum(sizes), b"\0")[-sum(sizes):]
        for size in sizes:
            yield int.from_bytes(data[:size], "big")
            data = data[size:]

    def swaps(self, emitter, data, _):
        locker, pool, d0, d1, liquidity, ratio, tick = self.packed(data, 20, 32, 16, 16, 16, 12, 4)
        d0, d1, liquidity = self.fitting(_signed(d0, 128), _signed(d1, 128), liquidity)
        return _hex(locker, 40), self.pool(emitter, _hex(pool, 64)), d0, d1, str(_expanded(ratio)), _signed(tick, 32), liquidity

    def oracle_snapshots(self, emitter, data, _):
        token, ticks, seconds, time = self.packed(data, 20, 8, 20, 4)
        return _hex(token, 40), time, _signed(ticks, 64), str(seconds)

    def twamm_virtual_order_executions(self, emitter, data, _):
        pool, rate0, rate1 = self.packed(data, 32, 14, 14)
        return self.extension_pool(emitter, _hex(pool, 64)), rate0, rate1

    def pool_initializations(self, emitter, data, _):
        pool, _, _, _, tick, ratio = self.words(data, 6)
        return _hash(int(emitter, 16), pool), _signed(tick, 32), str(_expanded(ratio & (1 << 96) - 1))

    def position_updates(self, emitter, data, _):
        locker, pool, salt, low, high, *amounts = self.words(data, 8)
        amounts = self.fitting(*(_signed(a, 128) for a in amounts))
        return _hex(locker, 40), self.pool(emitter, _hex(pool, 64)), _hex(salt, 64), _signed(low, 32), _signed(high, 32), *amounts

    def position_fees_collected(self, emitter, data, _):
        pool, salt, owner, low, high, *amounts = self.words(data, 7)
        self.fitting(*amounts)
        return self.pool(emitter, _hex(pool, 64)), _hex(owner, 40), _hex(salt, 64), _signed(low, 32), _signed(high, 32), *amounts

    def fees_accumulated(self, emitter, data, _):
        pool, *amounts = self.words(data, 3)
        self.fitting(*amounts)
        return self.pool(emitter, _hex(pool, 64)), *amounts

    def protocol_fees_withdrawn(self, emitter, data, _):
        recipient, token, amount = self.words(data, 3)
        return _hex(recipient, 40), _hex(token, 40), str(amount)

    def extension_registrations(self, emitter, data, _):
        return (_hex(*self.words(data, 1), 40),)

    def position_transfers(self, emitter, data, topics):
        if len(topics) < 4:
            raise Rejected("short_payload")
        return topics[3].lower(), "0x" + topics[1].lower()[-40:], "0x" + topics[2].lower()[-40:]

    order_transfers = position_transfers

    def order(self, emitter, data, bits):
        owner, salt, sell, buy, fee, start, end, quantity = self.words(data, 8)
        quantity = _signed(quantity, bits) if bits else quantity
        self.fitting(quantity)
        if max(start, end) >= 1 << 43:
            raise Rejected("out_of_range")
        pool = _hash(min(sell, buy), max(sell, buy), int(emitter, 16) << 96 | fee << 32)
        sides = (quantity, 0) if sell < buy else (0, quantity)
        times = (dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None) for t in (start, end))
        return self.extension_pool(emitter, pool), _hex(owner, 40), _hex(salt, 64), *sides, *times

    def twamm_order_updates(self, emitter, data, _):
        return self.order(emitter, data, 112)

    def twamm_proceeds_withdrawals(self, emitter, data, _):
        return self.order(emitter, data, None)

    def incentives_funded(self, emitter, data, _):
        owner, token, root, amount = self.words(data, 4)
        self.fitting(amount)
        return _hex(owner, 40), _hex(token, 40), _hex(root, 64), amount

    incentives_refunded = incentives_funded

    def token_wrapper_deployed(self, emitter, data, _):
        token, time, wrapper = self.words(data, 3)
        return _hex(wrapper, 40), _hex(token, 40), str(time)


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def decoded(request, data_dir):
    """Events and rejects by kind, pools and the root, by plain Python."""
    root = f"{data_dir}/{request.param}"
    roles = {r["address"].lower(): r["role"] for r in _table(root, "deployments")}
    received, chain = [], []
    for message in sorted(_table(root, "chain_feed"), key=lambda m: m["seq"]):
        number = message["block_number"]
        if number is not None:
            cut = number + (message["kind"] == "invalidate")
            chain = [m for m in chain if m["block_number"] < cut]
            if message["kind"] == "data":
                received.append(message)
                chain.append(message)

    def logs(messages):
        for m in messages:
            for place, log in enumerate(m["logs"] or []):
                emitter = (log["address"] or "").lower()
                kind = TOPICS.get((roles.get(emitter), log["topics"][0].lower() if log["topics"] else None))
                if kind:
                    event_id = m["block_number"] * 2 ** 32 + log["transaction_index"] * 2 ** 16 + log["event_index"]
                    yield kind, emitter, log, (event_id, m["block_number"], m["block_time"] and m["block_time"].replace(tzinfo=None), log["transaction_index"],
                                               log["event_index"], log["transaction_hash"] and log["transaction_hash"].lower(), emitter), (m["seq"], place)

    pools = {(r["core_address"], r["pool_id"]): r["key_hash"] for r in _table(root, "db_pool_keys")}
    for kind, emitter, log, *_ in logs(received):
        data = bytes.fromhex(log["data"][2:])
        if kind == "pool_initializations" and len(data) >= 192:
            pools[emitter, "0x" + data[:32].hex()] = _hash(int(emitter, 16), int.from_bytes(data[:32], "big"))
    registrations = {r["event_id"]: (r["extension"], r["emitter"]) for r in _table(root, "db_extension_registrations")}
    for kind, emitter, log, envelope, _ in logs(chain):
        if kind == "extension_registrations" and len(log["data"]) >= 66:
            registrations[envelope[0]] = ("0x" + log["data"].lower()[26:66], emitter)
    cores = defaultdict(list)
    for extension, core in registrations.values():
        cores[extension].append(core)
    decoder, events, rejects = Decoder(pools, cores), defaultdict(list), []
    for kind, emitter, log, envelope, (seq, place) in logs(chain):
        try:
            events[kind].append(envelope + decoder(kind, emitter, log))
        except Rejected as reason:
            rejects.append((seq, place, envelope[0], kind, str(reason), log["data"]))
    return root, events, rejects, pools


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_kind(spark, decoded):
    root, events, rejects, _ = decoded
    context = feed_jobs.FeedContext(spark, root)
    for kind in schemas.EVENT_KINDS:
        found = [tuple(int(v) if hasattr(v, "as_tuple") else v for v in r) for r in context.events(kind).collect()]
        assert sorted(found, key=repr) == sorted(events[kind], key=repr), kind
    assert _rows(context.rejects()) == sorted(rejects, key=repr)
    assert sum(map(len, events.values())) > 0


def test_pools_and_extensions(spark, decoded):
    root, events, rejects, pools = decoded
    found = {(r["core_address"], r["pool_id"]): r["key_hash"] for r in feed_jobs.FeedContext(spark, root, kinds=()).pool_keys.collect()}
    assert found == pools
    resolved = {(r["event_id"], r["kind"]): r["pool_key_hash"] for r in feed_jobs.resolve_extension_pools(spark, root).collect()}
    expected = {(e[0], kind): e[7] for kind in decode.TWAMM_KINDS for e in events[kind]}
    assert expected.items() <= resolved.items()
    unresolved = {(r["event_id"], r["kind"]) for r in feed_jobs.unresolved_pool_events(spark, root).collect()}
    assert {(r[2], r[3]) for r in rejects if r[4] == "unknown_pool" and r[3] in decode.CORE_POOL_KINDS} <= unresolved
    assert not unresolved & {(e[0], kind) for kind in decode.CORE_POOL_KINDS for e in events[kind]}
    oriented = {(r["event_id"], r["kind"]): (int(r["quantity0"]), int(r["quantity1"])) for r in feed_jobs.orient_orders(spark, root).collect()}
    for kind, at in (("twamm_order_updates", 10), ("twamm_proceeds_withdrawals", 10)):
        assert all(oriented[e[0], kind] == e[at:at + 2] for e in events[kind])
