"""A bounded memory of results per key."""

from collections.abc import Callable


# Longer keys are worked out each time; they hardly ever come back.
LONGEST = 64
# Mean length of the keys that a full generation may hold.
MEAN_LENGTH = 16


class Remembered(dict):
    """``work(key)`` for every text asked for, kept while it stays in use.

    At most two generations of ``size`` results, for ``size * MEAN_LENGTH``
    characters, are held: when the young one is full it becomes the old one, and
    keys met again move back.
    """

    def __init__(self, work: Callable, size: int):
        super().__init__()
        self.work, self.size, self.older, self.length = work, size, {}, 0

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.work(key)
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        if len(self) >= self.size or self.length > self.size * MEAN_LENGTH:
            self.older, self.length = dict(self), 0
            self.clear()
        self.length += len(key)
        self[key] = value
        return value
