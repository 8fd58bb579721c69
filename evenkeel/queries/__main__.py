"""`python -m evenkeel.queries` lists the built-in jobs, or runs one when given a job name and a data directory."""

from argparse import ArgumentParser

from evenkeel.queries.index import get_jobs
from evenkeel.session import build_session


def main() -> None:
    parser = ArgumentParser(prog="python -m evenkeel.queries")
    parser.add_argument("job", nargs="?", choices=get_jobs(), metavar="job")
    parser.add_argument("data_dir", nargs="?")
    args = parser.parse_args()
    if args.data_dir:
        get_jobs()[args.job](build_session(), args.data_dir).show(truncate=60)
    else:
        print(
            "\n".join(
                f"{name}: {job.__doc__}"
                for name, job in get_jobs().items()
                if args.job in (None, name)
            )
        )


if __name__ == "__main__":
    main()
