"""Reference implementations used to validate the distributed algorithms."""


def edit_distance(left, right):
    """Return the Levenshtein distance in code points."""
    previous_row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def components_of(edges):
    """Return the connected components as node sets. An edge may link any number of nodes."""
    component_by_node = {}
    for edge in edges:
        components = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        for smaller in components[:-1]:
            if smaller is not components[-1]:
                components[-1].update(smaller)
                component_by_node.update(dict.fromkeys(smaller, components[-1]))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
