"""The warehouse jobs: staging loaders, worklists, detail tables, marts, reports and checks."""
