"""A minimal DOM built with `html.parser`, used as a reference for testing the fast HTML scanner."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def find_all(
        self, name=None, tag=None, attribute="data-automation"
    ) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag) and name in (
                    None,
                    child.attributes.get(attribute),
                ):
                    yield child
                yield from child.find_all(name, tag, attribute)

    def find(self, *args, **kwargs) -> "Node | None":
        return next(self.find_all(*args, **kwargs), None)

    def text_of(self, *args, **kwargs) -> str:
        node = self.find(*args, **kwargs)
        return node.text if node else "Unknown"


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        matching_depths = [
            depth for depth, node in enumerate(self.path) if node.tag == tag
        ]
        if matching_depths:
            del self.path[matching_depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)
        else:
            self.path[-1].attributes["content"] = (
                self.path[-1].attributes.get("content", "") + data
            )


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]
