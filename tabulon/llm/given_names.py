"""Given names by script and gender; each name stands for one kind only."""

_NAMES = {
    ("latin", "f"): """Mary Anna Maria Emma Laura Sarah Julia Claire Elena Sophie Alice Carmen Linda Susan Karen Nancy Marie Camille Ingrid Petra
        Nora Ida Greta Lucia Vera Ines Flora Paula Agnes Irene Celia Astrid Helen Ruth Edith Rosa Noemi Lydia Thea Olivia Patricia Jennifer Elizabeth
        Barbara Jessica Lisa Betty Margaret Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Dorothy Melissa Deborah Stephanie Rebecca Sharon
        Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Heather Diane Joyce
        Victoria Kelly Christina Lauren Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Anne Sara Madison Frances
        Kathryn Janice Jane Abigail Judy Sophia Isabella Mia Amelia Charlotte Ella Chloe Lily Lucy Zoe Eva Eve Clara Marta Monica Silvia Sofia Beatriz
        Ana Isabel Pilar Dolores Mercedes Raquel Cristina Lucía María Sofía Inés Giulia Chiara Francesca Giovanna Paola Valentina Federica Elisa
        Sabine Monika Ursula Heike Birgit Katrin Claudia Anja Silke Gabriele Renate Hildegard Johanna Lena Leonie Katharina Franziska Angelika
        Isabelle Nathalie Sylvie Valérie Hélène Françoise Céline Chantal Monique Élodie Aurélie Brigitte Juliette Manon Léa Amélie Geneviève
        Agnieszka Katarzyna Małgorzata Joanna Ewa Zofia Magdalena Jana Lenka Zuzana Ivana Milica Jelena Katja Anneke Femke Saskia Karin Kristina
        Annika Elin Sigrid Solveig Freja Aino Fatima Aisha Layla Mariam Zainab Khadija Amina Yasmin Leila Ayşe Zeynep Elif Priya Anjali Lakshmi
        Deepika Sunita Kavita Yuki Sakura Yoko Keiko Akiko Mei Ling Linh Natalia Olga Irina Svetlana Tatiana Ekaterina Anastasia Ludmila Larisa
        Grace Ngozi Chioma Adaeze Amina Fatima Aisha Khadija Zainab Leila Wanjiru Thandiwe Priya Anjali Sunita Lakshmi Yuki Sakura Mei Linh""",
    ("latin", "m"): """John James Peter Thomas Michael David Robert William Pierre Carlos Hans Paul George Richard Joseph Daniel Antonio Miguel Stefan Luc
        Oscar Hugo Felix Bruno Victor Leon Simon Arthur Martin Walter Edgar Ralph Emil Diego Oliver Henry Marcel Ivo Anton Lars Charles Christopher
        Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian Timothy Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric
        Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Adam
        Nathan Douglas Zachary Kyle Noah Ethan Jeremy Keith Roger Terry Sean Gerald Carl Harold Lawrence Albert Alan Juan Bill Bob Tom Jim Joe Mike
        Dave Steve Tim Ben Sam Fred Philip Phillip Louis Lucas Liam Logan Mason Elijah Isaac Ian Neil Graham Colin Stuart José Jorge Luis Javier
        Fernando Rafael Manuel Pedro Pablo Sergio Alejandro Francisco Ricardo Eduardo Roberto Andrés Raúl Álvaro Jesús João Paulo Tiago Rui Giovanni
        Giuseppe Marco Luca Matteo Lorenzo Alessandro Francesco Paolo Stefano Mario Luigi Wolfgang Klaus Jürgen Dieter Uwe Günter Helmut Heinz
        Karl Fritz Otto Ludwig Friedrich Johann Matthias Andreas Markus Tobias Jens Jörg Sebastian Florian Jean Jacques Michel François Philippe
        Alain Nicolas Laurent Olivier Julien Antoine Mathieu Étienne Gérard René Guillaume Vincent Piotr Krzysztof Andrzej Tomasz Paweł Marek Jan
        Jakub Jiří Pavel Tomáš Milan Goran Zoran Dragan Willem Pieter Johan Erik Sven Bjørn Magnus Nils Anders Mikael Jukka Matti Mohammed Muhammad
        Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Mustafa Mehmet Emre Rahul Amit Raj Sanjay Vijay Arjun Hiroshi Takashi Kenji
        Haruki Wei Minh Vladimir Ivan Sergei Dmitri Alexei Mikhail Nikolai Boris Igor Oleg Yuri
        Chidi Emeka Chinedu Obinna Kwame Kofi Kwabena Babatunde Olumide Tendai Thabo Sipho Juma Abdullah Tariq Bilal Imran Suresh Ravi Anil Deepak""",
    ("cyrillic", "f"): """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Вера Нина Лидия Галина Раиса Юлия Полина Дарья Екатерина Анастасия
        Людмила Валентина Надежда Любовь Марина Лариса Тамара Оксана Ксения Алина Виктория Евгения Александра Софья София Алиса Варвара Маргарита
        Кристина Зоя Антонина Инна Яна Диана Наталия Елизавета Вероника""",
    ("cyrillic", "m"): """Иван Сергей Алексей Дмитрий Андрей Михаил Николай Павел Олег Игорь Борис Юрий Виктор Роман Максим Егор Александр Владимир
        Евгений Константин Антон Илья Кирилл Никита Артём Денис Василий Григорий Пётр Фёдор Леонид Анатолий Вячеслав Станислав Вадим Руслан Тимофей
        Матвей Степан Семён Геннадий Валерий Виталий Ярослав Даниил Глеб Георгий Лев Тарас Богдан""",
}
_KINDS = {name: kind for kind, names in _NAMES.items() for name in names.split()}
GIVEN = {kind: [name for name, own in _KINDS.items() if own == kind] for kind in _NAMES}
