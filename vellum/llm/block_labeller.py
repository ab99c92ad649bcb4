"""A recurrent labeller that tells a page's main text from everything around it.

A page is read as the sequence of its text blocks. Each block has a vector of
its tag path and a vector of its words, both summed from tables found by hash. A
bidirectional LSTM runs over the whole page and gives every block the chance
that it belongs to the main text. Names and words that training never saw stay
at zero, so they neither help nor harm.

The labeller is trained on made-up page layouts, since the kind of each part is
known there. Parts around the main text have telling names, telling wording, or
both. Where a name tells, the text may also be made of the words of real pages.
"""

from __future__ import annotations

import functools
import random
import re
import zlib
from collections.abc import Iterable, Sequence

import numpy as np

from vellum.llm.page_wording import COMMENT_HEADINGS, OTHER_WORDING, PROSE, phrases

#: A block: the different elements around it from the outermost in, each as its tag and names, and its text.
Block = tuple[tuple[str, ...], str]

PATH_ROWS, PATH_SIZE, WORD_SIZE, HIDDEN = 1 << 14, 16, 12, 24
TRAINING_PAGES, BATCH_PAGES, PASSES, RATE = 2_400, 30, 4, 0.02
LEAST_TEXTS = 40
#: Blocks, with padding, that go through the network at a time.
BATCH_CELLS = 1 << 15

#: Names of containers by what they hold.
MAIN_NAMES = "article content post entry story main body text page copy".split()
OTHER_PARTS = {
    "nav": "nav navbar navigation menu breadcrumb breadcrumbs toc links tabs".split(),
    "header": "header masthead top branding logo site".split(),
    "footer": "footer bottom copyright colophon legal imprint".split(),
    "aside": "sidebar aside widget related recommended popular trending rail more teaser".split(),
    "dialog": "notice cookie cookies consent gdpr alert banner popup modal overlay paywall message warning".split(),
    "div": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner adsense".split(),
    "form": "form login signup subscribe newsletter search contact register".split(),
    "section": "comments comment replies reply respond discussion disqus reactions responses thread".split(),
}

#: Words that turn such a name into the name of a chapter, as in "related-work".
SUBJECTS = "work works methods results history design theory studies research events analysis background".split()


@functools.lru_cache(maxsize=1 << 14)
def _path_rows(path: tuple[str, ...]) -> np.ndarray:
    names = {f"<{element.split(' ')[0]}" for element in path}
    for element in path:
        names.update(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", element.partition(" ")[2]).lower()))
    return np.array([zlib.crc32(name.encode()) % PATH_ROWS for name in sorted(names)] or [0])


def _hashed_words(text: str) -> np.ndarray:
    """Each different word once, so that repeating a word doesn't add to its weight."""
    words = set(re.findall(r"[^\W\d_]+|©", text.lower()))
    return np.sort(np.fromiter((zlib.crc32(word.encode()) for word in words), np.int64, len(words))) if words else np.full(1, -1)


def _ragged(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.concatenate(rows), np.cumsum(length) - length


class BlockLabeller:
    def __init__(self, seed: int = 0, texts: Iterable[str] = ()):
        """A labeller that knows the words in at least ``LEAST_TEXTS`` of ``texts``. From
        rarer ones it would learn chance."""
        #: Hashes of known words. Their vectors follow the first, which stands for all other words.
        words, count = np.unique(np.concatenate([np.full(LEAST_TEXTS, -1), *map(_hashed_words, texts)]), return_counts=True)
        self.known = words[count >= LEAST_TEXTS]
        draw = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE
        self.weights = {"path": np.zeros((PATH_ROWS, PATH_SIZE)), "word": np.zeros((len(self.known), WORD_SIZE))}
        for way in ("on", "back"):
            self.weights[f"{way}_in"] = draw.normal(0, size**-0.5, (size, 4 * HIDDEN))
            self.weights[f"{way}_state"] = draw.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"], self.weights["out_bias"] = draw.normal(0, HIDDEN**-0.5, 2 * HIDDEN), np.zeros(1)

    def _inputs(self, blocks: list[Block]) -> tuple[np.ndarray, tuple]:
        paths, path_first = _ragged([_path_rows(path) for path, _ in blocks])
        words, word_first = _ragged([_hashed_words(text) for _, text in blocks])
        row = np.searchsorted(self.known, words).clip(max=len(self.known) - 1)
        words = np.where(self.known[row] == words, row, 0)
        # By the root of their number, so that one telling word still shows among others.
        share = np.diff(np.append(word_first, len(words)))[:, None] ** -0.5
        path = np.add.reduceat(self.weights["path"][paths], path_first)
        word = np.add.reduceat(self.weights["word"][words], word_first) * share
        return np.hstack([path, word]), (paths, path_first, words, word_first, share)

    def _run(self, way: str, x: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """States of one direction and, for training, what led to them; ``x`` is by step, page and feature."""
        state = cell = np.zeros((x.shape[1], HIDDEN))
        driven, states, kept = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"], [], []
        for step in driven:
            total = step + state @ self.weights[f"{way}_state"]
            gates = 1 / (1 + np.exp(-np.clip(total[:, : 3 * HIDDEN], -30, 30)))
            take, keep, show = np.split(gates, 3, axis=1)
            new, before, cell_before = np.tanh(total[:, 3 * HIDDEN :]), state, cell
            cell = keep * cell + take * new
            state = show * np.tanh(cell)
            states.append(state)
            if training:
                kept.append((take, keep, show, new, cell, cell_before, before))
        return np.array(states), kept

    def _unrun(self, way: str, x: np.ndarray, kept: list, slope: np.ndarray, slopes: dict) -> np.ndarray:
        """Slopes of the inputs, from those of the states; adds the weights' to ``slopes``."""
        state_slope = cell_slope = np.zeros(slope.shape[1:])
        totals = np.zeros((*slope.shape[:2], 4 * HIDDEN))
        of_state = np.zeros_like(self.weights[f"{way}_state"])
        for t in range(len(kept) - 1, -1, -1):
            take, keep, show, new, cell, cell_before, before = kept[t]
            state_slope = state_slope + slope[t]
            bent = np.tanh(cell)
            cell_slope = cell_slope + state_slope * show * (1 - bent**2)
            totals[t] = np.hstack([
                cell_slope * new * take * (1 - take),
                cell_slope * cell_before * keep * (1 - keep),
                state_slope * bent * show * (1 - show),
                cell_slope * take * (1 - new**2),
            ])
            of_state += before.T @ totals[t]
            state_slope, cell_slope = totals[t] @ self.weights[f"{way}_state"].T, cell_slope * keep
        slopes[f"{way}_state"], slopes[f"{way}_bias"] = of_state, totals.sum(axis=(0, 1))
        slopes[f"{way}_in"] = np.einsum("tbi,tbj->ij", x, totals)
        return totals @ self.weights[f"{way}_in"].T

    def _chances(self, pages: list[list[Block]], labels: np.ndarray | None = None) -> tuple[np.ndarray, dict]:
        """The chance of each block of ``pages`` in turn and, given its labels, the slopes of the weights."""
        length = np.fromiter(map(len, pages), np.int64, len(pages))
        page, step = np.repeat(np.arange(len(pages)), length), np.concatenate([np.arange(n) for n in length])
        turned = length[page] - 1 - step
        flat, hashed = self._inputs([block for blocks in pages for block in blocks])
        x, reverse = np.zeros((2, length.max(), len(pages), flat.shape[1]))
        x[step, page], reverse[turned, page] = flat, flat
        (on, on_kept), (back, back_kept) = self._run("on", x, labels is not None), self._run("back", reverse, labels is not None)
        both = np.hstack([on[step, page], back[turned, page]])
        chance = 1 / (1 + np.exp(-np.clip(both @ self.weights["out"] + self.weights["out_bias"], -30, 30)))
        if labels is None:
            return chance, {}
        miss = (chance - labels) / len(labels)
        slopes = {"out": both.T @ miss, "out_bias": miss.sum(keepdims=True)}
        slope, on_slope, back_slope = miss[:, None] * self.weights["out"], np.zeros_like(on), np.zeros_like(back)
        on_slope[step, page], back_slope[turned, page] = slope[:, :HIDDEN], slope[:, HIDDEN:]
        inputs = self._unrun("on", x, on_kept, on_slope, slopes)[step, page]
        inputs += self._unrun("back", reverse, back_kept, back_slope, slopes)[turned, page]
        paths, path_first, words, word_first, share = hashed
        slopes["path"], slopes["word"] = np.zeros_like(self.weights["path"]), np.zeros_like(self.weights["word"])
        np.add.at(slopes["path"], paths, np.repeat(inputs[:, :PATH_SIZE], np.diff(np.append(path_first, len(paths))), axis=0))
        np.add.at(slopes["word"], words, np.repeat(inputs[:, PATH_SIZE:] * share, np.diff(np.append(word_first, len(words))), axis=0))
        return chance, slopes

    def train(self, pages: list[tuple[list[Block], list[bool]]], seed: int = 0) -> None:
        """Adam over ``pages``, each with a label for each block, in ever smaller steps."""
        order, step, steps = random.Random(seed), 0, PASSES * -(-len(pages) // BATCH_PAGES)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for _ in range(PASSES):
            order.shuffle(pages)
            for start in range(0, len(pages), BATCH_PAGES):
                batch, step = pages[start : start + BATCH_PAGES], step + 1
                _, slopes = self._chances([blocks for blocks, _ in batch], np.concatenate([labels for _, labels in batch]))
                slopes["word"][0] = 0
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    pace = RATE * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[name] -= pace * mean[name] / (np.sqrt(square[name]) + 1e-8)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of like
        length go through together."""
        found = [np.zeros(0, bool)] * len(pages)
        batch: list[int] = []

        def judge() -> None:
            if batch:
                chance, _ = self._chances([pages[k] for k in batch])
                for k, part in zip(batch, np.split(chance > 0.5, np.cumsum([len(pages[k]) for k in batch])[:-1])):
                    found[k] = part
                batch.clear()

        for k in sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k])):
            if (len(batch) + 1) * len(pages[k]) > BATCH_CELLS:
                judge()
            batch.append(k)
        judge()
        return found


_OTHER_WORDING = {kind: phrases(wording) for kind, wording in OTHER_WORDING.items()}
_COMMENT_HEADINGS, _PROSE = phrases(COMMENT_HEADINGS), phrases(PROSE)
_PROSE_WORDS = " ".join(_PROSE).split()
_OTHER_NAMES = sorted({name for names in OTHER_PARTS.values() for name in names})


def made_up_page(draw: random.Random, words: Sequence[str]) -> tuple[list[Block], list[bool]]:
    """A page layout with a main text among other parts, and each block's label."""
    around = ["html", "body", *draw.choice([[], ["div page"], ["div wrapper", "div container"], ["div site"], ["main"]])]
    blocks: list[Block] = []
    labels: list[bool] = []

    def add(path: Iterable[str], leaves: Sequence[str], text: str, is_main: bool) -> None:
        blocks.append((tuple(dict.fromkeys([*path, *filter(None, draw.choice(leaves).split(">"))])), text))
        labels.append(is_main)

    def page_words(longest: int, known: Sequence[str] = ()) -> str:
        count = draw.randint(1, draw.choice([3, 8, longest]))
        # Other pages have words that these pages don't.
        pool = words if draw.random() < 0.6 else ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(5)]
        return " ".join(draw.choice(known if known and draw.random() < 0.5 else pool) for _ in range(count))

    def running(longest: int) -> str:
        """Sentences, or words in any order, so that common words tell nothing by themselves."""
        return page_words(longest, draw.choice([(), _PROSE_WORDS])) if draw.random() < 0.7 else " ".join(draw.choices(_PROSE, k=draw.randint(1, 4)))

    def telling(kind: str, most: int) -> str:
        """Wording of the part, sometimes with other words."""
        return " ".join([*draw.choices(_OTHER_WORDING[kind], k=draw.randint(1, most)), *([page_words(15)] if draw.random() < 0.3 else [])])

    def named(inside: list[str], kind: str) -> None:
        name = draw.choice(OTHER_PARTS[kind])
        path = [*inside, kind if draw.random() < 0.4 and kind not in ("div", "section") else f"{draw.choice(['div', 'ul', 'section', 'p', 'span', kind])} {name}"]
        for _ in range(draw.randint(1, 6)):
            text = running(40) if draw.random() < 0.6 else telling(kind, 1)
            add(path, ["p", "li>a", "ul>li>a", "span", "div", "h3", "label", "a", "p>a", "button"], text, False)

    def unnamed(inside: list[str], kind: str) -> None:
        """Only its wording tells this part, or the heading above it."""
        path = [*inside, *draw.choice([[], ["div"], ["div"], ["section"]])]
        if kind == "section":
            add(path, ["h2", "h3", "p", "div", "p>b", ""], draw.choice(_COMMENT_HEADINGS), False)
            leaves = [draw.choice(["ul>li", "ul>li>p", "ol>li", "div>p", "p", "div"])]
            for _ in range(draw.randint(1, 6)):
                add(path, leaves, telling(kind, 2) if draw.random() < 0.6 else running(15), False)
        else:
            leaves = [draw.choice(["ul>li>a", "ul>li", "a", "p", "p", "span", "div", ""])]
            for _ in range(draw.randint(1, 6 if kind in ("nav", "aside") else 2)):
                add(path, leaves, telling(kind, 4), False)

    def other(inside: list[str], kinds: Sequence[str]) -> None:
        (named if draw.random() < 0.6 else unnamed)(inside, draw.choice(kinds))

    for kind in draw.sample(["header", "nav", "dialog", "div", "form", "aside"], draw.randint(0, 4)):
        other(around, [kind])
    names = " ".join(draw.sample(MAIN_NAMES, draw.randint(1, 2)))
    main = [*around, draw.choice(["article", "article", "main", f"div {names}", f"div {names}", f"section {names}", f"article {names}", "div"])]
    if draw.random() < 0.85:
        add([*main, *draw.choice([[], [], ["header"]])], ["h1", "h2"], page_words(15), True)
    inside, left = main, 0
    longest = draw.choice([80, 80, 80, 3])
    for _ in range(draw.randint(1, draw.choice([15] * 7 + [60]))):
        if not left:
            chapter = f"{draw.choice(_OTHER_NAMES)}-{draw.choice(SUBJECTS)}"
            inside, left = draw.choice([(main, 1)] * 8 + [([*main, "section"], 3), ([*main, f"{draw.choice(['section', 'div'])} {chapter}"], 3)])
        left -= 1
        # Articles quote licences, too; below an article they belong to the page.
        quotes = "article" in main[-1] and draw.random() < 0.12
        add(inside, ["p", "p", "p", "p>b", "b>p", "p>a", "h2", "h3", "ul>li", "ol>li", "blockquote>p", "div>p", "pre", "table>tr>td", "div"], draw.choice(_OTHER_WORDING["footer"]) if quotes else running(longest), True)
        if draw.random() < 0.12:
            other(main, ["div", "aside", "form", "dialog", "nav"])
    for kind in draw.sample(["section", "aside", "div", "form", "dialog", "footer", "nav"], draw.randint(0, 5)):
        other(around if kind == "footer" or draw.random() < 0.7 else main, [kind])
    if draw.random() < 0.3:
        unnamed(around, "footer")
    return blocks, labels


def trained_labeller(words: Sequence[str], seed: int = 0) -> BlockLabeller:
    """A labeller trained on ``TRAINING_PAGES`` layouts; ``words`` are those of real pages."""
    draw = random.Random(seed)
    pages = [made_up_page(draw, words or [""]) for _ in range(TRAINING_PAGES)]
    labeller = BlockLabeller(seed, (text for blocks, _ in pages for _, text in blocks))
    labeller.train(pages, seed)
    return labeller
