"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text, n):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def meets_jaccard_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def jaccard_groups(rows, n, percent):
    """Cluster rows by Jaccard similarity and return (doc_id, n_shingles, component_id, n_links) for each."""
    shingles = [build_shingles(text, n) for _, text in rows]
    labels, n_links = list(range(len(rows))), Counter()
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingles[i], shingles[j], percent):
            n_links.update([i, j])
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        ids[label] += [doc_id] * (doc_id is not None)
    return [
        (row[0], len(shingles[i]), min(ids[labels[i]], default=None), n_links[i])
        for i, row in enumerate(rows)
    ]


def dedup_lines(documents, percent):
    """Yield (doc_id, deduplicated text, removed line numbers) per document. The input must be sorted."""
    seen = []
    for doc_id, text in documents:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            shingles = build_shingles(line, 1)
            if any(meets_jaccard_threshold(shingles, other, percent) for other in seen):
                removed.append(line_no)
            seen.append(shingles)
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), removed


def dedup_substrings(documents, min_bytes):
    """Yield (doc_id, n_bytes, removed spans, retained bytes) per document. The input must be sorted."""
    seen = set()
    for doc_id, text in documents:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if (window := content[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        retained = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(content), [
            list(match.span()) for match in re.finditer(b"x+", duplicate_mask)
        ], retained


def compute_base_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def scan_base_secrets(text):
    """Return (n_assign, n_access, n_hex, digest of the matched spans)."""
    rules = [
        (
            "assign",
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind, _, _ in rules),
        sha256(serialized.encode()).hexdigest(),
    )


def hex_digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return hex_digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(digests):
    """Return the Merkle root and each digest's inclusion proof, with one (slot, siblings) pair per level."""
    proofs, positions = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        groups = [digests[start : start + 16] for start in range(0, len(digests), 16)]
        for proof, (group_index, slot) in zip(
            proofs, (divmod(pos, 16) for pos in positions), strict=True
        ):
            proof.append(
                (slot, groups[group_index][:slot] + groups[group_index][slot + 1 :])
            )
        digests, positions = [hex_digest(*group) for group in groups], [
            pos // 16 for pos in positions
        ]
    return digests[0], proofs


def manifest_entries(rows):
    """Yield (row, position, subroot, root, proof) for each (doc_id, source, ...) row."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    groups = [
        sorted(
            (row for row in rows if row[1] == source),
            key=lambda row: (row[0] is None, row[0], hash_leaf(row)),
        )
        for source in sources
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in group]) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs, strict=True
    ):
        for position, (row, proof) in enumerate(zip(group, proofs, strict=True)):
            yield row, position, subroot, root, proof + subroot_proof


def compute_root_from_proof(digest, proof):
    for slot, siblings in proof:
        digest = hex_digest(*siblings[:slot], digest, *siblings[slot:])
    return digest


def conversation_digests(turns):
    """Yield (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256) from ordered (conv_id, role, text) turns."""
    conversations = defaultdict(list)
    for conv_id, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        yield conv_id, len(conv_turns), hex_digest(transcript), len(
            loss_text
        ), hex_digest(loss_text)


def search_ranking(rows, queries, k):
    """Score every document with BM25 and yield the top ``k`` per query as (item_id, rank, doc_id, score)."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    docs = [
        (doc_id, Counter(terms)) for doc_id, text in rows if (terms := tokenize(text))
    ]
    doc_freqs = Counter(term for _, tfs in docs for term in tfs)
    n_terms = sum(tfs.total() for _, tfs in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id, text in set(queries):
        hits, query_terms = [], tokenize(text)
        for doc_id, tfs in docs:
            norm = 75 + 25 * tfs.total() * len(docs) // n_terms
            scores = (
                idf.get(term, 0) * (10**9 * tfs[term] // (1000 * tfs[term] + 12 * norm))
                for term in query_terms
            )
            hits.append((-sum(scores), doc_id is None, doc_id))
        for rank, (neg_score, _, doc_id) in enumerate(
            sorted(hit for hit in hits if hit[0])[:k], 1
        ):
            yield item_id, rank, doc_id, -neg_score
