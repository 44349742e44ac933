"""Multi-hop shuffle routing from many senders to many receivers, with bounded fan-out per node.

If every block wrote to every bucket, the number of shuffled rows would grow quadratically with corpus size, and at a
terabyte each row would hold three records. Records are instead routed through layers of relays in a butterfly network:
a node ID combines digits of the sender and receiver addresses, and each hop replaces one sender digit with one receiver
digit. Each layer has about as many relays as there are receivers, so a relay holds about as much data as a receiver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cdcflow.llm.arrays import mix64

# A block's records can be split into this many messages and still compress well. Two hops reach 16 million receivers.
FAN_OUT = 4096


def _routing_address(ids: np.ndarray) -> np.ndarray:
    """Map IDs to addresses with evenly distributed digits.

    Bucket IDs are sequential from 0; block IDs hold their task ID in the upper 32 bits.
    """
    ids = ids.astype(np.uint64)
    return ids + mix64(ids >> np.uint64(32))


class Route(NamedTuple):
    """A routing plan with ``hops`` stages and a fan-out of ``fan`` per node. A single hop is a direct shuffle."""

    hops: int
    fan: int

    @classmethod
    def over(cls, num_receivers: int) -> Route:
        """Return the shortest route to roughly ``num_receivers`` receivers that stays within ``FAN_OUT``.

        The fan-out is a power of two, so the receiver IDs in a message share their low bits, which compress away.
        """
        hops = 1
        while FAN_OUT**hops < num_receivers:
            hops += 1
        bits_per_hop = -(-(num_receivers - 1).bit_length() // hops)
        return cls(hops, min(1 << bits_per_hop, FAN_OUT))

    def stops(self, senders: np.ndarray, receivers: np.ndarray, hop: int) -> np.ndarray:
        """Return each record's node ID after the given ``hop``.

        Routing depends only on the sender and receiver, so it is deterministic across task retries.
        """
        if hop == self.hops:
            return receivers
        receiver_modulus = np.uint64(self.fan**hop)
        sender_modulus = np.uint64(self.fan ** (self.hops - hop))
        return (
            _routing_address(receivers) % receiver_modulus * sender_modulus
            + _routing_address(senders) % sender_modulus
        ).astype(np.int64)
