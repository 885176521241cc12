"""Build CLIs from functions: each function is a subcommand and its parameters are the arguments.

The exit status is 0 on success, 2 for invalid arguments and 1 if a job or a validation check
fails. The last line printed is the elapsed time in whole seconds.
"""

from __future__ import annotations

import argparse
import inspect
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import get_type_hints

from rainfare.session import build_session

Command = Callable[..., int | None]


class CommandLine:
    """A program's subcommand registry. ``choices`` maps parameter names to allowed values."""

    def __init__(
        self, program: str, choices: Mapping[str, Collection] | None = None
    ) -> None:
        self._program = program
        self._choices = choices or {}
        self._commands: list[Command] = []

    def command(self, func: Command) -> Command:
        """Register a function that takes the session first. Keyword-only parameters are options."""
        self._commands.append(func)
        return func

    def main(self, argv: Sequence[str] | None = None) -> int:
        """Run one command and return the exit status."""
        args = vars(self._parser().parse_args(argv))
        handler = args.pop("command")
        start_time = time.monotonic()
        status = handler(build_session(f"{self._program} {handler.__name__}"), **args)
        print(int(time.monotonic() - start_time))
        return status or 0

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(prog=self._program)
        subparsers = parser.add_subparsers(required=True, metavar="command")
        for func in self._commands:
            name = func.__name__.replace("_", "-")
            summary = func.__doc__
            subparser = subparsers.add_parser(name, help=summary, description=summary)
            subparser.set_defaults(command=func)
            _, *parameters = inspect.signature(func).parameters.values()
            for parameter in parameters:
                self._add_argument(
                    subparser, parameter, get_type_hints(func)[parameter.name]
                )
        return parser

    def _add_argument(
        self,
        parser: argparse.ArgumentParser,
        parameter: inspect.Parameter,
        arg_type: type,
    ) -> None:
        name, default = parameter.name, parameter.default
        kwargs = {"type": arg_type, "choices": self._choices.get(name)}
        if parameter.kind is parameter.KEYWORD_ONLY:
            option = f"--{name.replace('_', '-')}"
            help_text = f"default: {default}" if default else None
            parser.add_argument(option, default=default, help=help_text, **kwargs)
        elif default is parameter.empty:
            parser.add_argument(name, metavar=name, **kwargs)
        else:
            parser.add_argument(name, nargs="?", default=default, **kwargs)
