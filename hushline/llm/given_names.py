"""Given names by script and gender, by which people are found and renamed.

Names that are more often a month, a place or a plain word at the start of a sentence are left out.
"""

from __future__ import annotations

_NAMES = {
    ("latin", "f"): """
        Abigail Adele Adriana Agnes Agnieszka Aisha Alessandra Alexandra Alice Alicia Alina Allison Amanda Amelia Amy Ana Anastasia Andrea Angela
        Angelina Anita Anja Anke Anna Anne Annette Annie Antonia Ashley Astrid Audrey Aurora Ayse Barbara Beatrice Beatriz Benedetta Bernadette Bettina
        Betty Beverly Birgit Blanca Bonnie Brenda Brigitte Brittany Camille Carina Carla Carmen Carol Carolina Caroline Carolyn Caterina Catherine Cathy
        Cecilia Celine Céline Chantal Charlotte Cheryl Chiara Chloe Chloé Christina Christine Cindy Claire Clara Claudia Clémence Concepción Connie
        Cristina Cynthia Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Dorothea Dorothy Edith Eileen Elaine Eleanor Elena Elisabeth
        Élise Elizabeth Ella Ellen Élodie Emily Emma Erica Erika Esther Eva Evelyn Fatima Federica Fernanda Fiona Francesca Franziska Françoise
        Frieda Gabriela Gabriele Geneviève Gertrud Gisela Giulia Gloria Greta Guadalupe Hannah Hanna Heather Heidi Heike Helen Helena Hélène Helga
        Hildegard Ilse Ines Inés Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Janine Jasmin Jeanne Jennifer Jenny Jessica
        Joan Joanna Johanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karolina Katarzyna Kate Katharina
        Katherine Kathleen Kathryn Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristina Laura Lauren Lea Léa Lena Leonie Leticia Lina Linda
        Lisa Lori Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Madison Magdalena Maja Małgorzata Manon Manuela Margaret Margarita Margot
        Marguerite Maria María Marie Marina Marion Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes Mia Michaela Michelle
        Mila Miriam Monica Monika Monique Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra
        Pilar Priya Rachel Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sandrine Sara Sarah
        Sharon Shirley Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Susan Susana Susanne Svetlana Sylvia
        Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Tina Tracy Ursula Ute Valentina Valeria Valérie Vanessa Vera Verónica Veronica Veronika
        Véronique Virginie Wendy Ximena Yasmin Yolanda Yvonne Zoe Zofia
        Amélie Ann Emilia Grace Kathy Kim Liz Mei Rose Sue Sunita Victoria Yuki""",
    ("latin", "m"): """
        Aaron Abdul Adam Adrian Adrien Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexis Alfonso Alfred Ali Álvaro
        Anders André Andreas Andrés Andrew Andrzej Angelo Anthony Antoine Anton Antonio António Arnaud Arthur Arturo Axel Baptiste Benjamin Benoît Bernard
        Bernd Bernhard Björn Bradley Brandon Brian Bruce Bruno Bryan Carl Carlos Cédric Cesar César Charles Christian Christoph Christophe Christopher
        Claude Clemens Craig Damien Daniel David Dennis Derek Didier Diego Dieter Dietmar Dirk Dmitri Dominik Donald Douglas Dylan Eduardo Edward Edwin Emil
        Emilio Emmanuel Enrique Eric Erich Erik Ernst Esteban Ethan Étienne Eugene Fabian Fabien Federico Felipe Felix Fernando Florian Francesco Francis
        Francisco François Franz Frédéric Frederick Friedrich Fritz Gabriel Gary Georg George Georges Gerald Gérard Gerhard Gilles Giovanni Giuseppe
        Gonzalo Gregory Guido Guillaume Guillermo Günter Günther Gustav Gustavo Hans Harald Harold Hassan Hector Héctor Heinrich Heinz Helmut Henri Henrik
        Henry Herbert Hermann Holger Horst Howard Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Iván Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeffrey
        Jens Jeremy Jérôme Jesse Jesús Joachim Joao João Joe Joel Johann Johannes John Jonas Jonathan Jorge José Jose Josef Joseph Joshua Juan Jules Julian Julien
        Julio Jürgen Justin Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Konstantin Krzysztof Kurt Kyle Lars Laurent Lawrence Leo Leon León Leonard
        Leonardo Lorenzo Louis Luc Luca Lucas Ludwig Luigi Luis Lukas Łukasz Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Markus Martin Mateo Mathieu
        Matteo Matthew Matthias Maurice Mauricio Max Maxime Maximilian Michael Michał Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Mustafa Nathan Nicholas
        Nicolas Nicolás Niklas Nikolai Nils Noah Norbert Olaf Oliver Olivier Omar Oscar Óscar Otto Pablo Paolo Pascal Patrick Paul Paulo Pedro Peter Philip
        Philipp Philippe Pierre Piotr Quentin Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Romain
        Ronald Rüdiger Rudolf Russell Ryan Samuel Scott Sean Sebastian Sébastien Sergio Simon Stefan Stefano Stephan Stéphane Stephen Steve Steven Sven
        Sylvain Terry Theodor Théo Thierry Thomas Thorsten Timothy Tobias Todd Tomás Tomasz Torsten Travis Tyler Udo Ulrich Uwe Valentin Vicente Victor
        Víctor Vincent Vladimir Volker Walter Werner Wilhelm William Wolfgang Xavier Yann Yannick Yves Yusuf Zachary
        Amit Anil Ben Bill Bob Chris Dan Deepak Frank Fred Greg Harry Hiroshi Jack Jeff Jerry Jim Ken Kenji Larry Mark Matt Nick Rahul Raj Ron Roy Sam Sanjay Tim Tom Tony Wei""",
    ("cyrillic", "f"): """
        Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Ева Евгения
        Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда
        Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав
        Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита
        Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав""",
}
GIVEN = {kind: sorted(set(names.split())) for kind, names in _NAMES.items()}
