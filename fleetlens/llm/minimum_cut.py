"""Two-way labelling of the nodes of a small graph at the least cost, by a minimum cut."""

from __future__ import annotations

from collections import deque


def labelled(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """For each node, whether it is on the positive side of the cheapest labelling.

    A node pays the size of its score for a label against its sign, and an edge
    ``(a, b, weight)`` pays its weight where its ends have different labels. Of equally
    cheap labellings, the one with the most positive nodes is returned.

    Nodes whose score outweighs all their open edges are decided at once, and their edges
    become part of their neighbours' scores. What is left goes to the maximum flow.
    """
    near: list[dict[int, int]] = [{} for _ in scores]
    for a, b, weight in edges:
        if a != b and weight > 0:
            near[a][b] = near[a].get(b, 0) + weight
            near[b][a] = near[b].get(a, 0) + weight
    balance = list(scores)
    held = [sum(n.values()) for n in near]
    label: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        node = waiting.popleft()
        if label[node] is not None or not (balance[node] >= held[node] or -balance[node] > held[node]):
            continue
        label[node] = balance[node] >= held[node]
        for other, weight in near[node].items():
            if label[other] is None:
                balance[other] += weight if label[node] else -weight
                held[other] -= weight
                waiting.append(other)
    rest = [i for i, known in enumerate(label) if known is None]
    if rest:
        place = {node: i for i, node in enumerate(rest)}
        links = [(place[a], place[b], w) for a in rest for b, w in near[a].items() if a < b and b in place]
        for node, positive in zip(rest, _cut([balance[node] for node in rest], links), strict=True):
            label[node] = positive
    return [bool(x) for x in label]


def _cut(balance: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node is on the source's side of the minimum cut that leaves it most nodes."""
    source, sink = len(balance), len(balance) + 1
    #: For each node, the numbers of its arcs; arc i ^ 1 runs back along arc i.
    arcs: list[list[int]] = [[] for _ in range(sink + 1)]
    head: list[int] = []
    room: list[int] = []

    def add(a: int, b: int, there: int, back: int) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            arcs[start].append(len(head))
            head.append(end)
            room.append(capacity)

    for node, score in enumerate(balance):
        if score > 0:
            add(source, node, score, 0)
        elif score < 0:
            add(node, sink, -score, 0)
    for a, b, weight in links:
        add(a, b, weight, weight)

    def levels() -> list[int]:
        """The number of arcs with room from each node to the sink, or -1."""
        level = [-1] * len(arcs)
        level[sink] = 0
        queue = deque([sink])
        while queue:
            node = queue.popleft()
            for arc in arcs[node]:
                if room[arc ^ 1] and level[head[arc]] < 0:
                    level[head[arc]] = level[node] + 1
                    queue.append(head[arc])
        return level

    while (level := levels())[source] >= 0:
        tried = [0] * len(arcs)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                full = next(i for i, arc in enumerate(path) if not room[arc])
                node = head[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(arcs[node]):
                arc = arcs[node][tried[node]]
                if room[arc] and level[head[arc]] == level[node] - 1:
                    path.append(arc)
                    node = head[arc]
                else:
                    tried[node] += 1
            elif path:
                node = head[path.pop() ^ 1]
                tried[node] += 1
            else:
                break
    return [far < 0 for far in level[:source]]
