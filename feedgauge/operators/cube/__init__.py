"""The daily cube: six activity measures by os, by gender and by age."""
