"""A cuckoo filter over the digests of live texts, with the digests themselves behind it."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_FILLED = 0.9
MOST_MOVES = 200


class CuckooIndex:
    """Groups of equal texts by digest: the largest id and the number of texts in each.

    The filter holds a 16-bit tag for each live digest in one of two buckets. A
    digest whose tag is in neither bucket is surely new. Where a tag matches, the
    digest stored for that slot is compared in full. When the filter gets too
    full, it is built again at twice the size from the stored digests.

    Digests are rows of four 64-bit numbers. All work is done on whole batches.
    """

    def __init__(self, buckets: int = 1024):
        self.digests = np.zeros((0, 4), np.uint64)
        self.latest, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.live = np.zeros(0, bool)
        self._random = np.random.Generator(np.random.PCG64(3))
        self._clear(buckets)

    def __len__(self) -> int:
        return int(self.live.sum())

    def add(self, digests: np.ndarray, latest: np.ndarray, count: np.ndarray) -> None:
        """Put texts into their groups; ``latest`` and ``count`` describe a group of equal texts in each row."""
        while len(digests):
            slots = self._find(digests)
            known = slots >= 0
            groups = self.entries.flat[slots[known]]
            np.maximum.at(self.latest, groups, latest[known])
            np.add.at(self.count, groups, count[known])
            new = np.flatnonzero(~known)
            # Of equal new digests one goes in; the others meet it in the next pass.
            first = new[np.unique(digests[new, 0], return_index=True)[1]]
            self._insert(digests[first], latest[first], count[first])
            later = np.setdiff1d(new, first, assume_unique=True)
            digests, latest, count = digests[later], latest[later], count[later]

    def remove(self, digests: np.ndarray) -> None:
        """Forget the groups of these digests. Unknown digests change nothing."""
        slots = self._find(digests)
        slots = slots[slots >= 0]
        self.live[self.entries.flat[slots]] = False
        self.tags.flat[slots] = 0

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digest, largest id and number of texts of every live group."""
        return self.digests[self.live], self.latest[self.live], self.count[self.live]

    def _clear(self, buckets: int) -> None:
        self.mask = np.uint64(buckets - 1)
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.entries = np.zeros((buckets, SLOTS), np.int64)

    def _home(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (digests[:, 1] >> np.uint64(48)).astype(np.uint16) | np.uint16(1), digests[:, 0] & self.mask

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """The second bucket of a tag, from either of its two."""
        return buckets ^ ((tags.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20) & self.mask)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that aren't there."""
        tags, home = self._home(digests)
        found = np.full(len(digests), -1)
        for buckets in (home, self._other(home, tags)):
            row, slot = np.nonzero(self.tags[buckets] == tags[:, None])
            same = (self.digests[self.entries[buckets[row], slot]] == digests[row]).all(1)
            found[row[same]] = buckets[row[same]].astype(np.int64) * SLOTS + slot[same]
        return found

    def _insert(self, digests: np.ndarray, latest: np.ndarray, count: np.ndarray) -> None:
        entries = np.arange(len(self.digests), len(self.digests) + len(digests))
        self.digests = np.concatenate([self.digests, digests])
        self.latest, self.count = np.append(self.latest, latest), np.append(self.count, count)
        self.live = np.append(self.live, np.ones(len(digests), bool))
        if len(self) > MOST_FILLED * self.tags.size or not self._place(entries):
            self._rebuild()

    def _rebuild(self) -> None:
        """Make the filter anew from the stored digests, twice as large until they fit."""
        self.digests, self.latest, self.count = self.groups()
        self.live = np.ones(len(self.digests), bool)
        buckets = len(self.tags)
        while True:
            buckets *= 2
            if len(self.digests) <= MOST_FILLED / 2 * buckets * SLOTS:
                self._clear(buckets)
                if self._place(np.arange(len(self.digests))):
                    return

    def _place(self, entries: np.ndarray) -> bool:
        """Give each entry a slot, moving others to their second bucket where both are full."""
        tags, buckets = self._home(self.digests[entries])
        for _ in range(MOST_MOVES):
            if not len(entries):
                return True
            others = self._other(buckets, tags)
            to_other = self.tags[buckets].all(1) & ~self.tags[others].all(1)
            # One entry a bucket and pass.
            into, chosen = np.unique(np.where(to_other, others, buckets), return_index=True)
            free = self.tags[into] == 0
            slot = np.where(free.any(1), free.argmax(1), self._random.integers(0, SLOTS, len(into)))
            out_tags, out_entries = self.tags[into, slot], self.entries[into, slot]
            self.tags[into, slot], self.entries[into, slot] = tags[chosen], entries[chosen]
            moved = out_tags != 0
            waiting = np.ones(len(entries), bool)
            waiting[chosen] = False
            buckets = np.concatenate([buckets[waiting], self._other(into[moved], out_tags[moved])])
            tags = np.concatenate([tags[waiting], out_tags[moved]])
            entries = np.concatenate([entries[waiting], out_entries[moved]])
        return not len(entries)
