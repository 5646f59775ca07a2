"""Plain-Python graph algorithms on small graphs, used as references for the Spark jobs."""

from __future__ import annotations

import collections
import math

import numpy as np
import pyarrow.parquet as pq


def load_adjacency(path: str) -> list[tuple[str, list[str]]]:
    lines = pq.read_table(path).column("line").to_pylist()
    out = []
    for line in lines:
        title, rest = line.split("\t", 1)
        out.append((title, rest.split("\t", 1)[0].split(",")))
    return out


def nodes_and_edges(adj):
    nodes = set()
    occ = collections.Counter()
    for t, links in adj:
        nodes.add(t)
        for x in links:
            nodes.add(x)
            occ[(t, x)] += 1
    return sorted(nodes, key=lambda s: s.encode()), occ


def pagerank(adj, d=0.85, seed=None, iters=2000):
    nodes, occ = nodes_and_edges(adj)
    ix = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    out = collections.Counter()
    for (s, _), c in occ.items():
        out[s] += c
    r = np.full(m, 1.0 / m) if seed is None else np.eye(m)[ix[seed]]
    src = np.array([ix[s] for (s, _) in occ]) if occ else np.zeros(0, int)
    dst = np.array([ix[t] for (_, t) in occ]) if occ else np.zeros(0, int)
    w = np.array([c / out[s] for (s, _), c in occ.items()])
    dangling = np.array([out[n] == 0 for n in nodes])
    for _ in range(iters):
        contrib = np.zeros(m)
        np.add.at(contrib, dst, r[src] * w)
        dm = r[dangling].sum()
        if seed is None:
            new = (1 - d) / m + d * (dm / m + contrib)
        else:
            new = d * contrib
            new[ix[seed]] += (1 - d) + d * dm
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    return {n: r[i] for i, n in enumerate(nodes)}


def undirected(adj):
    nodes, occ = nodes_and_edges(adj)
    nb = collections.defaultdict(set)
    for (s, t) in occ:
        if s != t:
            nb[s].add(t)
            nb[t].add(s)
    return nodes, nb


def weak_components(adj):
    nodes, nb = undirected(adj)
    comp = {}
    for n in nodes:
        if n in comp:
            continue
        stack, members = [n], []
        comp[n] = None
        while stack:
            x = stack.pop()
            members.append(x)
            for y in nb[x]:
                if y not in comp:
                    comp[y] = None
                    stack.append(y)
        name = min(members, key=lambda s: s.encode())
        for x in members:
            comp[x] = (name, len(members))
    return comp


def strong_components(adj):
    nodes, occ = nodes_and_edges(adj)
    out = collections.defaultdict(list)
    for (s, t) in occ:
        out[s].append(t)
    index, low, onstack, stack, result, counter = {}, {}, set(), [], {}, [0]
    for root in nodes:
        if root in index:
            continue
        work = [(root, 0)]
        while work:
            v, i = work.pop()
            if i == 0:
                index[v] = low[v] = counter[0]
                counter[0] += 1
                stack.append(v)
                onstack.add(v)
            children = out[v]
            if i < len(children):
                work.append((v, i + 1))
                w = children[i]
                if w not in index:
                    work.append((w, 0))
                elif w in onstack:
                    low[v] = min(low[v], index[w])
                continue
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    onstack.discard(w)
                    members.append(w)
                    if w == v:
                        break
                name = min(members, key=lambda s: s.encode())
                for w in members:
                    result[w] = (name, len(members))
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    return result


def bfs(adj, seed):
    nodes, occ = nodes_and_edges(adj)
    if seed not in nodes:
        return {}
    out = collections.defaultdict(set)
    for (s, t) in occ:
        out[s].add(t)
    dist = {seed: 0}
    frontier = [seed]
    while frontier:
        nxt = []
        for x in frontier:
            for y in out[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    return dist


def hits(adj, rounds=50):
    nodes, occ = nodes_and_edges(adj)
    ix = {n: i for i, n in enumerate(nodes)}
    a_mat = np.zeros((len(nodes), len(nodes)))
    for (s, t) in occ:
        a_mat[ix[s], ix[t]] = 1.0
    h = np.ones(len(nodes))
    a = np.zeros(len(nodes))
    for _ in range(rounds):
        a = a_mat.T @ h
        na = math.sqrt((a * a).sum())
        a = a / na if na > 0 else a
        h = a_mat @ a
        nh = math.sqrt((h * h).sum())
        h = h / nh if nh > 0 else h
    return {n: (h[i], a[i]) for i, n in enumerate(nodes)}


def core_numbers(adj):
    nodes, nb = undirected(adj)
    deg = {n: len(nb[n]) for n in nodes if nb[n]}
    core = {}
    remaining = dict(deg)
    k = 0
    while remaining:
        v = min(remaining, key=lambda x: remaining[x])
        k = max(k, remaining[v])
        core[v] = k
        del remaining[v]
        for u in nb[v]:
            if u in remaining:
                remaining[u] -= 1
    return {n: (deg[n], core[n]) for n in deg}


def label_propagation(adj, rounds=10):
    nodes, nb = undirected(adj)
    label = {n: n for n in nodes}
    for _ in range(rounds):
        new = {}
        for n in nodes:
            if not nb[n]:
                new[n] = label[n]
                continue
            cnt = collections.Counter(label[u] for u in nb[n])
            best = max(cnt.values())
            new[n] = min((lab for lab, c in cnt.items() if c == best), key=lambda s: s.encode())
        label = new
    return label
